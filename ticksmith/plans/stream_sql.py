"""DuckDB SQL stating what the streaming jobs return when the whole table
arrives in one micro-batch: the batch results restricted to the windows the
final watermark (newest event time minus one minute) has closed."""

from ticksmith.plans.batch_sql import (
    _BAR_COLS,
    _SESSION,
    LINE_TICKS,
    RECORD_TICKS,
    _bars,
    _decoded_from,
    _price_jump,
    _trailing,
    _volume,
)

_CLOSED_BARS = f"""
all_bars AS ({_bars('1 minute')}),
mark AS (SELECT max(event_time) - INTERVAL 1 MINUTE AS w FROM ticks),
bars AS (SELECT all_bars.* FROM all_bars, mark WHERE window_end <= w),
rbars AS (SELECT row_number() OVER () AS rid, * FROM bars)
"""

STREAM_MINUTE_BARS = f"WITH {RECORD_TICKS}, {_CLOSED_BARS} SELECT {_BAR_COLS} FROM bars"

STREAM_PRICE_JUMP_ALERTS = f"WITH {RECORD_TICKS}, {_CLOSED_BARS} {_price_jump('bars')}"

STREAM_VOLUME_ALERTS = f"""
WITH {RECORD_TICKS}, {_CLOSED_BARS}, stats AS ({_trailing('rbars', 'bars')}) {_volume('stats')}
"""

STREAM_ALERT_FEED = f"""
WITH {RECORD_TICKS}, {_CLOSED_BARS}, stats AS ({_trailing('rbars', 'bars')})
{_price_jump('bars')} UNION ALL {_volume('stats')}
"""

STREAM_SESSION_TICKS = (
    f"WITH {RECORD_TICKS}, labelled AS (SELECT *, {_SESSION} AS session FROM ticks) "
    "SELECT * FROM labelled WHERE session IS NOT NULL"
)

STREAM_LINE_BARS = f"WITH {LINE_TICKS}, {_CLOSED_BARS} SELECT {_BAR_COLS} FROM bars"

STREAM_TICK_ARCHIVE = f"WITH {RECORD_TICKS} SELECT *, current_date AS date FROM ticks"

STREAM_BAR_ARCHIVE = f"""
WITH {RECORD_TICKS}, {_CLOSED_BARS}
SELECT {{'start': window_start, 'end': window_end}} AS "window", symbol, avg_price, total_volume,
       high_price, low_price, current_date AS date
FROM bars
"""

_SENT_TICKS = _decoded_from(
    "SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM (SELECT DISTINCT key, value FROM tick_records)"
)

STREAM_DEDUPLICATED_BARS = f"WITH {_SENT_TICKS}, {_CLOSED_BARS} SELECT {_BAR_COLS} FROM bars"

STREAM_TRADING_BURSTS = f"""
WITH {RECORD_TICKS},
mark AS (SELECT max(event_time) - INTERVAL 1 MINUTE AS w FROM ticks),
used AS (SELECT * FROM ticks WHERE event_time > TIMESTAMP '1970-01-01'),
steps AS (SELECT *, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS before FROM used),
numbered AS (
  SELECT *, sum(CASE WHEN event_time < before + INTERVAL 30 SECOND THEN 0 ELSE 1 END)
              OVER (PARTITION BY symbol ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS run
  FROM steps
),
bursts AS (
  SELECT symbol, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS n_ticks,
         sum(volume)::BIGINT AS total_volume, max(price) AS high_price, min(price) AS low_price
  FROM numbered GROUP BY symbol, run
)
SELECT bursts.* FROM bursts, mark WHERE burst_end + INTERVAL 30 SECOND <= w
"""

STREAM_SILENCE_ALERTS = f"""
WITH {RECORD_TICKS},
mark AS (SELECT max(event_time) - INTERVAL 1 MINUTE AS w FROM ticks),
trading AS (
  SELECT DISTINCT symbol, event_time, {_SESSION} AS session FROM ticks
  WHERE symbol IS NOT NULL AND event_time > TIMESTAMP '1970-01-01'
),
steps AS (
  SELECT *, lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS later,
         CAST(event_time + INTERVAL 7 HOUR AS DATE) + CASE session WHEN 'morning' THEN TIME '11:30' ELSE TIME '15:00' END
           - INTERVAL 7 HOUR AS session_end
  FROM trading WHERE session IS NOT NULL
)
SELECT symbol, event_time AS last_event_time, event_time + INTERVAL 5 MINUTE AS alert_time, session
FROM steps, mark
WHERE (later IS NULL OR later >= event_time + INTERVAL 5 MINUTE)
  AND event_time + INTERVAL 5 MINUTE <= least(session_end, w)
"""

STREAM_CONFIRMED_JUMPS = f"""
WITH {RECORD_TICKS}, {_CLOSED_BARS}, stats AS ({_trailing('rbars', 'bars')}),
jumps AS ({_price_jump('bars')}), volumes AS ({_volume('stats')})
SELECT j.symbol, j.window_start AS jump_start, v.window_start AS volume_start, j.value_before AS low_price,
       j.value_after AS high_price, v.value_before AS avg_volume, v.value_after AS total_volume
FROM jumps j JOIN volumes v
  ON v.symbol = j.symbol AND v.window_start BETWEEN j.window_start AND j.window_start + INTERVAL 5 MINUTE
"""

STREAM_SQL = {
}
