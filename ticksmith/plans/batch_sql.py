"""DuckDB SQL stating what the batch jobs return, over the feed's tables
registered as views (``tick_records``, ``tick_lines``, ``bar_history``).

The tests run these statements and compare their rows with the Spark jobs.
They are written the plain, brute-force way (self-joins for trailing
baselines, explicit JSON typing), independent of how the jobs compute.
"""

# Strict JSON typing of a payload: a field counts only when its JSON type
# fits; text that is not a JSON object gives a row of nulls.
_PAYLOAD_FIELDS = """
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.price')::DOUBLE END AS price,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
          AND json_extract(j, '$.volume')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(j, '$.volume')::INTEGER END AS volume,
    CASE WHEN json_type(j, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.bid')::DOUBLE END AS bid,
    CASE WHEN json_type(j, '$.ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.ask')::DOUBLE END AS ask,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
          AND json_extract(j, '$.timestamp')::HUGEINT BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN json_extract(j, '$.timestamp')::BIGINT END AS "timestamp"
"""

_EVENT_TIME = """
    CASE WHEN "timestamp" BETWEEN -9223372036854775 AND 9223372036854775
         THEN make_timestamp("timestamp" * 1000) END AS event_time
"""


def _decoded_from(text_sql: str) -> str:
    return f"""
    raw_text AS ({text_sql}),
    payload AS (
      SELECT CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
      FROM raw_text
    ),
    fields AS (SELECT {_PAYLOAD_FIELDS} FROM payload),
    quoted_ticks AS (SELECT symbol, price, volume, bid, ask, "timestamp", {_EVENT_TIME} FROM fields),
    ticks AS (SELECT symbol, price, volume, "timestamp", event_time FROM quoted_ticks)
    """


RECORD_TICKS = _decoded_from("SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM tick_records")

# Landing lines: strip a byte-order mark and surrounding white space; drop
# lines left empty.
LINE_TICKS = _decoded_from(
    """
    SELECT txt FROM (
      SELECT regexp_replace(value, '^[\\x{FEFF}\\s]+|\\s+$', '', 'g') AS txt FROM tick_lines
    ) WHERE txt <> ''
    """
)


def _bars(width: str, source: str = "ticks", extra: str = "") -> str:
    keys = "symbol" + (f", {extra}" if extra else "")
    return f"""
    SELECT {keys}, avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume,
           max(price) AS high_price, min(price) AS low_price,
           time_bucket(INTERVAL '{width}', event_time, TIMESTAMP '1970-01-01') AS window_start,
           time_bucket(INTERVAL '{width}', event_time, TIMESTAMP '1970-01-01') + INTERVAL '{width}' AS window_end
    FROM {source} WHERE event_time IS NOT NULL
    GROUP BY {keys}, window_start
    """


_BAR_COLS = "symbol, avg_price, total_volume, high_price, low_price, window_start, window_end"

# Half-up rounding to two places of the shortest decimal form of a double.
def _pct(before: str, after: str) -> str:
    return (
        f"round(CAST(CAST((({after}) - ({before})) / NULLIF(({before}), 0) * 100 AS VARCHAR) "
        f"AS DECIMAL(38, 18)), 2)::DOUBLE"
    )


def _price_jump(source: str, extra: str = "") -> str:
    ex = f", {extra}" if extra else ""
    return f"""
    SELECT window_start, symbol, 'PRICE_JUMP' AS alert_type, low_price AS value_before,
           high_price AS value_after, {_pct('low_price', 'high_price')} AS change_percentage{ex}
    FROM {source}
    WHERE low_price <> 0 AND (high_price - low_price) / low_price > 0.05
    """


def _trailing(source: str, history: str, extra: str = "") -> str:
    """Per bar of ``source`` (with a ``rid`` row id): count and sum of the
    volumes of ``history`` bars of the same symbol in the five minutes before."""
    ex = f", b.{extra}" if extra else ""
    return f"""
    SELECT b.rid, b.symbol, b.window_start, b.total_volume{ex},
           count(h.total_volume) AS n, sum(h.total_volume) AS s
    FROM {source} b
    LEFT JOIN {history} h
      ON h.symbol = b.symbol
     AND h.window_start >= b.window_start - INTERVAL 5 MINUTE
     AND h.window_start < b.window_start
    WHERE b.symbol IS NOT NULL
    GROUP BY b.rid, b.symbol, b.window_start, b.total_volume{ex}
    """


def _volume(stats: str, extra: str = "") -> str:
    ex = f", {extra}" if extra else ""
    mean = "(s::DOUBLE / n)"
    return f"""
    SELECT window_start, symbol, 'HIGH_VOLUME' AS alert_type, {mean} AS value_before,
           total_volume::DOUBLE AS value_after, {_pct(mean, 'total_volume::DOUBLE')} AS change_percentage{ex}
    FROM {stats}
    WHERE total_volume IS NOT NULL AND n >= 1 AND total_volume::HUGEINT * n > 3 * s
    """


_MINUTE_BARS = f"bars AS ({_bars('1 minute')}), rbars AS (SELECT row_number() OVER () AS rid, * FROM bars)"

DECODE_TICKS = f"WITH {RECORD_TICKS} SELECT * FROM ticks"

DECODE_TICKS_WITH_QUOTES = f"WITH {RECORD_TICKS} SELECT * FROM quoted_ticks"

DECODE_TICK_LINES = f"WITH {LINE_TICKS} SELECT * FROM ticks"

MINUTE_BARS = f"WITH {RECORD_TICKS}, bars AS ({_bars('1 minute')}) SELECT {_BAR_COLS} FROM bars"

FIVE_MINUTE_BARS = f"WITH {RECORD_TICKS}, bars AS ({_bars('5 minutes')}) SELECT {_BAR_COLS} FROM bars"

LATEST_WINDOW = f"WITH {RECORD_TICKS}, {_MINUTE_BARS} SELECT max(window_start) AS latest_window_start FROM bars"

PRICE_JUMP_ALERTS = f"WITH {RECORD_TICKS}, {_MINUTE_BARS} {_price_jump('bars')}"

TRAILING_VOLUME_BASELINE = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}, stats AS ({_trailing('rbars', 'bars')})
SELECT symbol, window_start, total_volume, CASE WHEN n > 0 THEN s::DOUBLE / n END AS avg_volume,
       n::BIGINT AS n_bars
FROM stats
"""

VOLUME_ALERTS = f"WITH {RECORD_TICKS}, {_MINUTE_BARS}, stats AS ({_trailing('rbars', 'bars')}) {_volume('stats')}"

VOLUME_BASELINE = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}, anchor AS (SELECT max(window_start) AS t FROM bars)
SELECT symbol, avg(total_volume)::DOUBLE AS avg_volume
FROM bars, anchor
WHERE window_start >= t - INTERVAL 5 MINUTE AND window_start < t AND total_volume IS NOT NULL
GROUP BY symbol
"""

ALERT_FEED = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}, stats AS ({_trailing('rbars', 'bars')})
{_price_jump('bars')} UNION ALL {_volume('stats')}
"""

# Trading sessions at UTC+7 (no daylight saving): Monday to Friday,
# [09:00, 11:30) morning and [13:00, 15:00) afternoon local time.
_SESSION = """
    CASE WHEN isodow(event_time + INTERVAL 7 HOUR) <= 5 THEN
      CASE WHEN CAST(event_time + INTERVAL 7 HOUR AS TIME) >= TIME '09:00:00'
            AND CAST(event_time + INTERVAL 7 HOUR AS TIME) < TIME '11:30:00' THEN 'morning'
           WHEN CAST(event_time + INTERVAL 7 HOUR AS TIME) >= TIME '13:00:00'
            AND CAST(event_time + INTERVAL 7 HOUR AS TIME) < TIME '15:00:00' THEN 'afternoon'
      END
    END
"""

TRADING_SESSION_LABEL = f"WITH {RECORD_TICKS} SELECT *, {_SESSION} AS session FROM ticks"

TRADING_SESSION_TICKS = (
    f"WITH {RECORD_TICKS}, labelled AS (SELECT *, {_SESSION} AS session FROM ticks) "
    "SELECT * FROM labelled WHERE session IS NOT NULL"
)

_SESSION_BARS = f"""
labelled AS (SELECT *, {_SESSION} AS session FROM ticks),
in_session AS (SELECT * FROM labelled WHERE session IS NOT NULL),
sbars AS ({_bars('1 minute', 'in_session', 'session')}),
rsbars AS (SELECT row_number() OVER () AS rid, * FROM sbars)
"""

SESSION_MINUTE_BARS = f"WITH {RECORD_TICKS}, {_SESSION_BARS} SELECT {_BAR_COLS}, session FROM sbars"

SESSION_ALERT_FEED = f"""
WITH {RECORD_TICKS}, {_SESSION_BARS}, stats AS ({_trailing('rsbars', 'sbars', 'session')})
{_price_jump('sbars', 'session')} UNION ALL {_volume('stats', 'session')}
"""

_STORED = f"""
stored AS (
  SELECT DISTINCT symbol, avg_price, total_volume, high_price, low_price,
         timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end
  FROM bar_history
),
rstored AS (SELECT row_number() OVER () AS rid, * FROM stored)
"""

BAR_HISTORY_DEDUP = f"WITH {_STORED} SELECT * FROM stored"

BAR_HISTORY_ALERTS = f"""
WITH {_STORED}, stats AS ({_trailing('rstored', 'stored')})
{_price_jump('stored')} UNION ALL {_volume('stats')}
"""

STORED_LOOKBACK_BARS = f"""
WITH {_STORED}, anchor AS (SELECT max(window_end) AS t FROM stored)
SELECT stored.* FROM stored, anchor
WHERE window_start >= t - INTERVAL 5 MINUTE AND window_start < t
"""

STORED_VOLUME_BASELINE = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}, {_STORED},
stored_end AS (SELECT max(window_end) AS e FROM stored),
anchor AS (SELECT min(window_start) AS t FROM bars, stored_end WHERE window_start >= e)
SELECT symbol, avg(total_volume)::DOUBLE AS avg_volume
FROM stored, anchor
WHERE window_start >= t - INTERVAL 5 MINUTE AND window_start < t AND total_volume IS NOT NULL
GROUP BY symbol
"""

_ANCHORED = f"""
{RECORD_TICKS}, {_MINUTE_BARS}, {_STORED},
batch_day AS (
  SELECT max(CAST(window_start AS DATE)) AS d FROM bars WHERE isodow(CAST(window_start AS DATE)) <= 5
),
batch AS (
  SELECT bars.* FROM bars, batch_day
  WHERE window_start >= d + INTERVAL 6 HOUR AND window_start < d + INTERVAL 8 HOUR
),
history AS (
  SELECT {_BAR_COLS} FROM stored
  UNION ALL
  SELECT {_BAR_COLS} FROM bars, batch_day WHERE window_start < d + INTERVAL 8 HOUR
),
anchor AS (SELECT max(window_start) AS t FROM batch),
baseline AS (
  SELECT symbol, count(total_volume) AS n, sum(total_volume) AS s
  FROM history, anchor
  WHERE window_start >= t - INTERVAL 5 MINUTE AND window_start < t AND total_volume IS NOT NULL
  GROUP BY symbol
),
joined AS (SELECT batch.*, n, s FROM batch JOIN baseline USING (symbol))
"""

ANCHORED_VOLUME_ALERTS = f"WITH {_ANCHORED} {_volume('joined')}"

BATCH_BARS_WITH_BASELINE = f"WITH {_ANCHORED} SELECT {_BAR_COLS}, s::DOUBLE / n AS avg_volume FROM joined"

ALERTS_WITH_HISTORY = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}, {_STORED},
history AS (SELECT {_BAR_COLS} FROM bars UNION ALL SELECT {_BAR_COLS} FROM stored),
stats AS ({_trailing('rbars', 'history')})
{_price_jump('bars')} UNION ALL {_volume('stats')}
"""

BACKFILL_BARS_FROM_LINES = f"WITH {LINE_TICKS}, bars AS ({_bars('1 minute')}) SELECT {_BAR_COLS} FROM bars"

BACKFILL_ALERTS_FROM_LINES = f"""
WITH {LINE_TICKS}, {_MINUTE_BARS}, stats AS ({_trailing('rbars', 'bars')})
{_price_jump('bars')} UNION ALL {_volume('stats')}
"""

_MISSING = """
    list_filter([
      CASE WHEN symbol IS NULL THEN 'symbol' END,
      CASE WHEN price IS NULL THEN 'price' END,
      CASE WHEN volume IS NULL THEN 'volume' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp' END
    ], lambda x: x IS NOT NULL)
"""

MALFORMED_TICK_RECORDS = f"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM tick_records
),
payload AS (
  SELECT "partition", "offset", txt,
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM rec
),
fields AS (SELECT "partition", "offset", txt, j, {_PAYLOAD_FIELDS} FROM payload)
SELECT "partition", "offset", txt AS payload, {_MISSING} AS missing, j IS NULL AS bad_json
FROM fields
WHERE symbol IS NULL OR price IS NULL OR volume IS NULL OR "timestamp" IS NULL
"""

TICK_ARCHIVE = f"WITH {RECORD_TICKS} SELECT *, CAST(event_time AS DATE) AS date FROM ticks"

LINE_TICK_ARCHIVE = f"WITH {LINE_TICKS} SELECT *, CAST(event_time AS DATE) AS date FROM ticks"

BAR_ARCHIVE = f"""
WITH {RECORD_TICKS}, bars AS ({_bars('1 minute')})
SELECT {{'start': window_start, 'end': window_end}} AS "window", symbol, avg_price, total_volume,
       high_price, low_price, CAST(window_start AS DATE) AS date
FROM bars
"""

_ALL_TICKS = f"""
ticks AS (
  SELECT * FROM (WITH {RECORD_TICKS} SELECT * FROM ticks)
  UNION ALL
  SELECT * FROM (WITH {LINE_TICKS} SELECT * FROM ticks)
)
"""

DAILY_SYMBOL_SUMMARY = f"""
WITH {_ALL_TICKS},
{_SESSION_BARS},
stats AS ({_trailing('rsbars', 'sbars')}),
alerts AS ({_price_jump('sbars')} UNION ALL {_volume('stats')}),
dated AS (SELECT *, CAST(event_time + INTERVAL 7 HOUR AS DATE) AS d FROM in_session),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, d ORDER BY price IS NULL, event_time, price) AS from_open,
         row_number() OVER (PARTITION BY symbol, d ORDER BY price IS NULL, event_time DESC, price) AS from_close
  FROM dated
),
days AS (
  SELECT symbol, d, max(price) FILTER (from_open = 1) AS open_price, max(price) AS high_price, min(price) AS low_price,
         max(price) FILTER (from_close = 1) AS close_price, sum(volume)::BIGINT AS total_volume
  FROM ranked GROUP BY symbol, d
),
counts AS (
  SELECT symbol, CAST(window_start + INTERVAL 7 HOUR AS DATE) AS d,
         count(*) FILTER (alert_type = 'PRICE_JUMP') AS jumps, count(*) FILTER (alert_type = 'HIGH_VOLUME') AS volumes
  FROM alerts GROUP BY ALL
),
changes AS (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY d) AS p FROM days)
SELECT c.symbol, c.d AS trade_date, open_price, high_price, low_price, close_price, total_volume,
       coalesce(jumps, 0)::BIGINT AS price_jumps, coalesce(volumes, 0)::BIGINT AS high_volumes,
       {_pct('p', 'close_price')} AS change_percentage
FROM changes c LEFT JOIN counts n ON n.symbol IS NOT DISTINCT FROM c.symbol AND n.d = c.d
"""

DAILY_TOP_MOVERS = f"""
WITH summary AS ({DAILY_SYMBOL_SUMMARY}),
moved AS (SELECT * FROM summary WHERE symbol IS NOT NULL AND change_percentage IS NOT NULL),
ranked AS (
  SELECT *, (SELECT 1 + count(*) FROM moved o
             WHERE o.trade_date = m.trade_date AND abs(o.change_percentage) > abs(m.change_percentage))::INTEGER AS rank
  FROM moved m
)
SELECT trade_date, rank, symbol, close_price, change_percentage, total_volume FROM ranked WHERE rank <= 10
"""


def _report_level(level: str, keys: tuple[str, ...]) -> str:
    columns = ", ".join(c if c in keys else f"NULL AS {c}" for c in ("trade_date", "session", "symbol"))
    grouped = f"GROUP BY {', '.join(keys)}" if keys else ""
    return f"""
    SELECT '{level}' AS level, {columns}, count(*) AS n_ticks, sum(volume)::BIGINT AS total_volume
    FROM dated {grouped} HAVING count(*) > 0
    """


MARKET_VOLUME_REPORT = f"""
WITH {_ALL_TICKS},
labelled AS (SELECT *, {_SESSION} AS session FROM ticks),
dated AS (SELECT *, CAST(event_time + INTERVAL 7 HOUR AS DATE) AS trade_date FROM labelled WHERE session IS NOT NULL)
{_report_level('symbol', ('trade_date', 'session', 'symbol'))}
UNION ALL {_report_level('session', ('trade_date', 'session'))}
UNION ALL {_report_level('day', ('trade_date',))}
UNION ALL {_report_level('total', ())}
"""

TICKS_WITH_LAST_BAR = f"""
WITH {RECORD_TICKS}, {_MINUTE_BARS}
SELECT t.*, b.window_start AS bar_start, b.avg_price AS bar_avg_price, b.total_volume AS bar_total_volume,
       {_pct('b.avg_price', 't.price')} AS change_percentage
FROM ticks t ASOF LEFT JOIN bars b ON t.symbol = b.symbol AND t.event_time >= b.window_end
"""

BUS_DELIVERY_AUDIT = """
WITH once AS (
  SELECT "partition", "offset", count(*) AS copies, any_value(key) AS k, any_value(value) AS v
  FROM tick_records GROUP BY "partition", "offset"
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", k, v ORDER BY "offset") > 1 AND octet_length(v) > 0 AS again
  FROM once
)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records,
       sum(copies - 1)::BIGINT AS n_repeated, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       count(*) FILTER (again) AS n_resent
FROM ordered GROUP BY "partition"
"""

# Query name -> SQL, for the batch jobs that SQL can state.
BATCH_SQL = {
    "decode_ticks": DECODE_TICKS,
    "decode_ticks_with_quotes": DECODE_TICKS_WITH_QUOTES,
    "decode_tick_lines": DECODE_TICK_LINES,
    "malformed_tick_records": MALFORMED_TICK_RECORDS,
    "minute_bars": MINUTE_BARS,
    "five_minute_bars": FIVE_MINUTE_BARS,
    "latest_window": LATEST_WINDOW,
    "price_jump_alerts": PRICE_JUMP_ALERTS,
    "trailing_volume_baseline": TRAILING_VOLUME_BASELINE,
    "volume_alerts": VOLUME_ALERTS,
    "volume_baseline": VOLUME_BASELINE,
    "alert_feed": ALERT_FEED,
    "trading_session_label": TRADING_SESSION_LABEL,
    "trading_session_ticks": TRADING_SESSION_TICKS,
    "session_minute_bars": SESSION_MINUTE_BARS,
    "session_alert_feed": SESSION_ALERT_FEED,
    "bar_history_dedup": BAR_HISTORY_DEDUP,
    "bar_history_alerts": BAR_HISTORY_ALERTS,
    "stored_lookback_bars": STORED_LOOKBACK_BARS,
    "stored_volume_baseline": STORED_VOLUME_BASELINE,
    "anchored_volume_alerts": ANCHORED_VOLUME_ALERTS,
    "batch_bars_with_baseline": BATCH_BARS_WITH_BASELINE,
    "alerts_with_history": ALERTS_WITH_HISTORY,
    "backfill_bars_from_lines": BACKFILL_BARS_FROM_LINES,
    "backfill_alerts_from_lines": BACKFILL_ALERTS_FROM_LINES,
    "tick_archive": TICK_ARCHIVE,
    "line_tick_archive": LINE_TICK_ARCHIVE,
    "bar_archive": BAR_ARCHIVE,
    "daily_symbol_summary": DAILY_SYMBOL_SUMMARY,
    "daily_top_movers": DAILY_TOP_MOVERS,
    "market_volume_report": MARKET_VOLUME_REPORT,
    "ticks_with_last_bar": TICKS_WITH_LAST_BAR,
    "bus_delivery_audit": BUS_DELIVERY_AUDIT,
}
