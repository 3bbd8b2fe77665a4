"""Column-level helpers built only from Spark's built-in functions."""

from ticksmith.functions.codec import parse_payload, payload_text, tick_json
from ticksmith.functions.numeric import exceeds_multiple, pct_change, ratio_above
from ticksmith.functions.timecols import event_time_from_millis, session_label, utc_date

__all__ = [
    "event_time_from_millis",
    "exceeds_multiple",
    "parse_payload",
    "payload_text",
    "pct_change",
    "ratio_above",
    "session_label",
    "tick_json",
    "utc_date",
]
