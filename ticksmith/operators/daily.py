"""End-of-day figures per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.numeric import pct_change, ratio_above
from ticksmith.functions.timecols import EXCHANGE_TIME_ZONE, utc_date
from ticksmith.operators import alerts as al
from ticksmith.operators.bars import bar_aggregate, flatten_window
from ticksmith.operators.sessions import in_session


#: Accuracy of the price sketches: about 0.3 % of the ranks.
SKETCH_SIZE = 2000

#: What each grouping set of the volume report groups by, by its bits.
_LEVELS = {0: "symbol", 1: "session", 3: "day", 7: "total"}


def trade_date(time: Column | str, tz: str = EXCHANGE_TIME_ZONE) -> Column:
    """The exchange's date at an instant."""
    return utc_date(F.from_utc_timestamp(time, tz))


def daily_summary(ticks: DataFrame, tz: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """One row per symbol and trading day, from the ticks inside sessions:
    ``symbol, trade_date, open_price, high_price, low_price, close_price,
    total_volume, price_jumps, high_volumes, change_percentage``.

    The open and close are the prices of the earliest and the latest tick that
    has one (at equal times the lowest). The alerts counted are those of the
    day's one-minute bars. The change is that of the close against the symbol's
    previous day; it is null on the first day and after a day whose close is
    null or 0. A null symbol is a group of its own.

    Ticks are combined to minutes before the shuffle; all later steps work on
    minutes and days.
    """
    priced = F.col("price").isNotNull()
    first = F.min(F.when(priced, F.struct("event_time", "price"))).alias("first")
    last = F.max(F.when(priced, F.struct("event_time", (-F.col("price")).alias("minus_price")))).alias("last")
    minutes = flatten_window(bar_aggregate(in_session(ticks, tz=tz), extra=(first, last)))
    jumps = ratio_above(F.col("high_price"), F.col("low_price"), al.DEFAULT_THRESHOLD)
    days = (
        al.with_trailing_stats(minutes, null_symbols=True)
        .groupBy("symbol", trade_date("window_start", tz).alias("trade_date"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("total_volume").alias("total_volume"),
            F.count_if(jumps).alias("price_jumps"),
            F.count_if(al.volume_fires()).alias("high_volumes"),
        )
        .withColumn("close_price", -F.col("last.minus_price"))
    )
    previous = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return days.select(
        "symbol",
        "trade_date",
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        "close_price",
        "total_volume",
        "price_jumps",
        "high_volumes",
        pct_change(previous, F.col("close_price")).alias("change_percentage"),
    )


def top_movers(summary: DataFrame, most: int = 10) -> DataFrame:
    """``trade_date, rank, symbol, close_price, change_percentage,
    total_volume``: of each day in ``daily_summary``, the symbols whose close
    changed most, up or down.

    Equal changes share a rank and all stay, so a day can have more than
    ``most`` rows. Null symbols and days without a change are left out. Each
    task drops what cannot be among the first before the days are gathered.
    """
    moved = summary.where("symbol IS NOT NULL AND change_percentage IS NOT NULL")
    order = Window.partitionBy("trade_date").orderBy(F.abs("change_percentage").desc())
    return moved.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= most).select(
        "trade_date", "rank", "symbol", "close_price", "change_percentage", "total_volume"
    )


def volume_report(ticks: DataFrame, tz: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """``level, trade_date, session, symbol, n_ticks, total_volume`` of the
    ticks in sessions: a row for each symbol, session and day, named by
    ``level``, and one for the total.

    Columns that a level does not group by are null, and so is the symbol of
    ticks without one. The ticks are read and added up once; the subtotals come
    from the rows by symbol.
    """
    symbols = in_session(ticks, tz=tz).groupBy(trade_date("event_time", tz).alias("trade_date"), "session", "symbol").agg(
        F.count("*").alias("n"), F.sum("volume").alias("volume")
    )
    levels = symbols.rollup("trade_date", "session", "symbol").agg(
        F.grouping_id().alias("bits"), F.sum("n").alias("n_ticks"), F.sum("volume").alias("total_volume")
    )
    name = F.create_map(*[F.lit(x) for pair in _LEVELS.items() for x in pair])[F.col("bits").cast("int")]
    return levels.select(name.alias("level"), "trade_date", "session", "symbol", "n_ticks", "total_volume")


def minute_price_sketches(ticks: DataFrame, tz: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """``symbol, minute, date, n_prices, sketch``: the distribution of the
    prices in each minute of the sessions, as a sketch that can be merged.
    ``date`` is the exchange's."""
    priced = in_session(ticks, tz=tz).where("price IS NOT NULL")
    minutes = priced.groupBy(F.window("event_time", "1 minute").alias("window"), "symbol").agg(
        F.count("*").alias("n_prices"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return minutes.select("symbol", F.col("window.start").alias("minute"), trade_date("window.start", tz).alias("date"),
                          "n_prices", "sketch")


def price_percentiles(sketches: DataFrame, by=("symbol", "date"), shares=(0.05, 0.5, 0.95)) -> DataFrame:
    """The percentiles ``p05``, ``p50`` and so on of the prices in all sketches
    of a group, with their number ``n_prices``."""
    merged = sketches.groupBy(*by).agg(
        F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{round(q * 100):02}") for q in shares]
    return merged.select(*by, "n_prices", *found)
