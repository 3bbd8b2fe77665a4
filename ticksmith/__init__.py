"""ticksmith: market-tick analytics on Spark.

Decodes JSON tick records from a message bus or a landing folder, rolls them
into per-symbol event-time bars, raises price-jump and high-volume alerts
against a trailing baseline, labels trading sessions, and stores ticks, bars
and alerts in date-partitioned Parquet or JDBC tables. Every operator is a
plain DataFrame transformation, so the same code serves historical tables and
Structured Streaming sources.
"""

from ticksmith.operators.alerts import (
    alert_feed,
    anchored_volume_alerts,
    bars_with_baseline,
    price_jump_alerts,
    trailing_volume_baseline,
    volume_alerts,
    volume_baseline,
)
from ticksmith.operators.bars import bars, flatten_window, latest_window, nest_window
from ticksmith.operators.decode import decode_lines, decode_ticks, malformed_records
from ticksmith.operators.encode import encode_ticks
from ticksmith.operators.history import dedup_bars, lookback_bars, merge_bars, range_bars
from ticksmith.operators.sessions import in_session, with_session

__all__ = [
    "alert_feed",
    "anchored_volume_alerts",
    "bars",
    "bars_with_baseline",
    "decode_lines",
    "decode_ticks",
    "dedup_bars",
    "encode_ticks",
    "flatten_window",
    "in_session",
    "latest_window",
    "lookback_bars",
    "malformed_records",
    "merge_bars",
    "nest_window",
    "price_jump_alerts",
    "range_bars",
    "trailing_volume_baseline",
    "volume_alerts",
    "volume_baseline",
    "with_session",
]
