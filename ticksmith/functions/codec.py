"""JSON tick payloads: parsing with the fixed schema, and encoding back.

Parsing runs in the JVM through ``from_json``. Spark's JSON reader already
nulls a single mistyped, missing or out-of-range field while keeping the rest
of the record, and nulls the whole record when the text is not JSON. Four
measures close the remaining gaps to strict JSON typing:

* ``allowNonNumericNumbers`` and ``allowSingleQuotes`` are off, so ``NaN`` or
  ``"Infinity"`` never become a price and text in single quotes is no JSON;
* a number too large for a double is null, not infinity;
* the text is parsed as the first of two array elements, because the parser
  ignores whatever follows a complete value. The second is a number made from
  the text, which shows that the parser reached the end;
* ``symbol`` is parsed as a VARIANT and kept only when the JSON value is a
  string, because a plain string field would turn ``123`` or ``true`` into
  text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timecols import event_time_from_millis

# White space by the JSON standard.
_SPACE = " \t\r\n"

_PARSE_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def payload_text(value: Column | str = "value") -> Column:
    """The record value as UTF-8 text (null stays null)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def record_digest(key: Column | str = "key", value: Column | str = "value") -> Column:
    """A SHA-256 that is equal for records whose key and value are equal, byte
    for byte. Null keys equal each other; without a value it is null."""
    key, value = (F.col(c) if isinstance(c, str) else c for c in (key, value))
    size = F.coalesce(F.octet_length(key), F.lit(-1)).cast("string").cast("binary")
    return F.unhex(F.sha2(F.concat(size, F.lit(b":"), F.coalesce(key, F.lit(b"")), value), 256))


def _wire_ddl(quotes: bool) -> str:
    fields = ["symbol: VARIANT", "price: DOUBLE", "volume: INT"]
    if quotes:
        fields += ["bid: DOUBLE", "ask: DOUBLE"]
    fields.append("timestamp: BIGINT")
    return f"array<struct<{', '.join(fields)}>>"


def payload_structs(text: Column, quotes: bool = False) -> Column:
    """The payload parsed with the fixed wire schema: an array of one struct
    ``tick``, which is null when the text is not one JSON object."""
    mark = F.xxhash64(text)
    both = F.concat(F.lit("["), text, F.lit(',{"timestamp":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(F.when(F.rtrim(text, F.lit(_SPACE)).endswith("}"), both), _wire_ddl(quotes), _PARSE_OPTIONS)

    def tick(a: Column) -> Column:
        whole = (F.size(a) == 2) & (F.get(a, F.lit(1))["timestamp"] == mark)
        return F.struct(F.when(whole, F.get(a, F.lit(0))).alias("tick"))

    return F.transform(F.array(parsed), tick)


def _finite(name: str) -> Column:
    value = F.col(f"tick.{name}")
    return F.when(F.abs(value) < F.lit(float("inf")), value).alias(name)


def parse_payload(df: DataFrame, text: Column, quotes: bool = False, keep=(), is_object: str | None = None) -> DataFrame:
    """A decoded tick per row of ``df``: ``symbol, price, volume, [bid,
    ask,] timestamp, event_time`` plus the ``keep`` columns, and a column
    named by ``is_object`` that tells whether the text is one JSON object.

    Decoding never fails: bad fields are null, and text that is not a JSON
    object gives all nulls. The JSON is parsed exactly once per row: the
    parsed struct is produced by a generator (``inline`` of a one-element
    array), which filters on the decoded columns cannot be pushed beneath,
    so Catalyst never re-inlines the parse into a pushed-down predicate.
    """
    fields = df.select(F.inline(payload_structs(text, quotes)), *keep)
    sym = F.col("tick.symbol")
    symbol = F.when(F.schema_of_variant(sym) == F.lit("STRING"), F.variant_get(sym, "$", "string"))
    cols = [symbol.alias("symbol"), _finite("price"), F.col("tick.volume").alias("volume")]
    if quotes:
        cols += [_finite("bid"), _finite("ask")]
    millis = F.col("tick.timestamp")
    cols += [millis.alias("timestamp"), event_time_from_millis(millis).alias("event_time")]
    if is_object:
        cols.append(F.col("tick").isNotNull().alias(is_object))
    return fields.select(*cols, *keep)


def tick_json(fields: list[str]) -> Column:
    """JSON object text of the given tick columns; null fields are omitted.

    ``to_json`` drops null struct fields by default, so an all-null tick
    becomes ``{}``.
    """
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "true"})
