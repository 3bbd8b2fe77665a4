"""A Merkle manifest of a dataset: one digest that stands for every row, and a
proof for each row that it belongs to that digest.

The rows of each group are the leaves of a tree, in the order of their ids.
Nothing is sorted to find a leaf's place. The ids of a group are marked in
bitmaps of fixed width, which every task builds for its own rows and which are
then merged. A directory holds the number of ids before each bitmap, so a
leaf's place is that number plus the bits before its own. Each level of the
tree puts the digests of up to eight neighbours into the slots of an array and
hashes them to one. The digests that remain for the groups are the leaves of
another such tree, whose last digest is the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 8

#: Bits of an id that choose its place in a bitmap of 4,096 bytes.
BITMAP_BITS = 15

#: Bits by which the directory combines the counts of bitmaps at each step.
DIRECTORY_BITS = 16

_ABSENT = "-"


def encoded(column: str) -> Column:
    """A value as text that ends where it says: its UTF-8 length, a colon and
    the value, or a hyphen for null."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit(_ABSENT))


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _leaves(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), encoded(group_col).alias("group"),
                       _digest(*[encoded(c) for c in columns]).alias("digest"))


def _before(counts: DataFrame, steps: int = 2) -> DataFrame:
    """``group, bucket, before, total``: how many ids the group has in earlier
    buckets, and in all.

    Buckets are added up by their leading bits first, so that no window holds
    more than the buckets that share these, whatever the ids are.
    """
    keys = ["group"] if steps == 0 else ["group", "parent"]
    own = counts.withColumn("parent", F.shiftright("bucket", DIRECTORY_BITS))
    siblings = Window.partitionBy(*keys)
    earlier = siblings.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if steps == 0:
        return own.select("group", "bucket", "before", F.sum("n").over(siblings).alias("total"))
    parents = counts.groupBy("group", F.shiftright("bucket", DIRECTORY_BITS).alias("bucket")).agg(F.sum("n").alias("n"))
    above = _before(parents, steps - 1).select("group", F.col("bucket").alias("parent"), F.col("before").alias("above"), "total")
    return own.join(above, keys).select("group", "bucket", (F.col("before") + F.col("above")).alias("before"), "total")


def _index(leaves: DataFrame) -> DataFrame:
    """``group, bucket, bitmap, before, total``: where ids lie in their group."""
    inside = F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    maps = leaves.where("id IS NOT NULL").groupBy("group", F.shiftright("id", BITMAP_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(inside).alias("bitmap")
    ).checkpoint()
    counts = maps.select("group", "bucket", F.bitmap_count("bitmap").alias("n"))
    return maps.join(_before(counts), ["group", "bucket"])


def _placed(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of smaller ids in the group, and
    ``total``; both are null for ids that the index does not have."""
    inside = F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).cast("int")
    whole, bit = F.shiftright(inside, 3), inside.bitwiseAND(F.lit(7))
    byte = F.conv(F.hex(F.substring("bitmap", whole + 1, F.lit(1))), 16, 10).cast("int")
    lower = byte.bitwiseAND(F.expr("shiftleft(1, _bit)") - 1)
    rank = F.col("before") + F.bitmap_count(F.substring("bitmap", F.lit(1), whole)) + F.bit_count(lower)
    found = F.getbit(byte, bit) == 1
    joined = leaves.withColumn("bucket", F.shiftright("id", BITMAP_BITS)).withColumn("_bit", bit).join(
        index, ["group", "bucket"], "left"
    )
    return joined.select(*leaves.columns, F.when(found, rank).alias("place"), "total")


def _runs(leaves: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, ``group, place, total, slots``, and the digest
    left for each group, ``group, total, digest``.

    Of several leaves with one place the smallest digest counts. A group with
    one leaf has a run, but its digest is the leaf itself.
    """
    nodes, levels, tops, covered = leaves, [], [], 1
    while not tops or covered < largest:
        slot = F.col("place").bitwiseAND(F.lit(ARITY - 1))
        slots = F.array(*[F.min(F.when(slot == k, F.col("digest"))) for k in range(ARITY)])
        runs = nodes.where(F.col("total") > (covered if levels else 0)).groupBy(
            "group", F.floor(F.col("place") / ARITY).alias("place")
        ).agg(F.min("total").alias("total"), slots.alias("slots")).checkpoint()
        joined = F.when(F.col("total") == 1, F.col("slots")[0]).otherwise(F.sha2(F.concat_ws("", "slots"), 256))
        levels.append(runs)
        nodes, covered = runs.select("group", "place", "total", joined.alias("digest")), covered * ARITY
        tops.append(nodes.where(F.col("total") <= covered).select("group", "total", "digest"))
    ends = tops[0]
    for more in tops[1:]:
        ends = ends.union(more)
    return levels, ends


def _beside(slot: Column) -> Column:
    """The digests to the left and to the right of a slot."""
    left, right = F.slice("slots", F.lit(1), slot), F.slice("slots", slot + 2, F.lit(ARITY))
    return F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of the lowest level with ``steps``, the neighbours on the way
    from the run's own digest to the root, and the other columns of ``tops``,
    which has ``group, total, steps`` for every group."""
    kept = [c for c in tops.columns if c not in ("group", "total")]
    above = None
    for level in reversed(range(len(levels))):
        low, high = ARITY**level, ARITY ** (level + 1)
        ends = tops.where((F.col("total") <= high) & (F.col("total") > (low if level else 0)))
        parents = ends.select("group", F.lit(0).cast("long").alias("place"), *kept)
        parents = parents if above is None else parents.union(above)
        runs = levels[level].join(parents, ["group", "place"])
        if level == 0:
            return runs
        each = runs.select("*", F.posexplode("slots").alias("slot", "digest")).where("digest IS NOT NULL")
        steps = F.concat(F.array(_beside(F.col("slot"))), "steps")
        above = each.withColumn("steps", steps).select("group", (F.col("place") * ARITY + F.col("slot")).alias("place"), *kept)


def _largest(rows: DataFrame) -> int:
    return rows.agg(F.max("total")).first()[0] or 0


def _numbered_groups(tops: DataFrame) -> DataFrame:
    """``tops`` with ``place``, by the value of the group, null first, and the
    number of groups as ``groups``. Only one row per task is counted at one
    place."""
    value = F.when(F.col("group") != _ABSENT, F.expr("substring(`group`, instr(`group`, ':') + 1)"))
    rows = tops.orderBy(value.asc_nulls_first()).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33)
    sizes = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_n").over(Window.partitionBy()).alias("groups"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("_task", task).join(starts, "_task").select(*tops.columns, place.alias("place"), "groups")


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str], id_col: str, group_col: str) -> None:
    """Write the manifest of ``docs`` to a new folder ``path``.

    A leaf is the SHA-256 of the ``columns`` of a row. Ids are integers; rows
    of one group that share an id have one leaf, the smallest of theirs, and
    rows without an id have none. A null group is a group of its own. An empty
    table has an empty manifest.
    """
    spark = docs.sparkSession
    leaves = _leaves(docs, columns, id_col, group_col).checkpoint()
    _index(leaves).write.option("compression", "zstd").parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    levels, tops = _runs(_placed(leaves.where("id IS NOT NULL"), index), _largest(index))

    groups = _numbered_groups(tops)
    upper = groups.select(F.lit("").alias("group"), "place", F.col("groups").alias("total"), "digest")
    top_levels, root = _runs(upper, _largest(upper))
    no_steps = F.expr("CAST(array() AS array<struct<left: string, right: string>>)")
    top_runs = _proofs(top_levels, root.select("group", "total", no_steps.alias("steps"), F.col("digest").alias("root")))
    ends = top_runs.select("total", "root", "steps", "slots", F.col("place").alias("run"))
    slot = (F.col("place") % ARITY).cast("int")
    own = F.when(F.col("groups") == 1, F.col("steps")).otherwise(F.concat(F.array(_beside(slot)), "steps"))
    subroots = groups.withColumn("run", F.floor(F.col("place") / ARITY)).join(ends.drop("total"), "run").select(
        "group", "total", own.alias("steps"), "root", F.col("digest").alias("subroot")
    )
    _proofs(levels, subroots.checkpoint()).write.option("compression", "zstd").parquet(f"{path}/proofs")


def verify_rows(docs: DataFrame, path: str, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """Hold every row of ``docs`` against the manifest at ``path``.

    Returns, under the name of the id and for each row: ``leaf``, ``subroot``
    and ``root`` of the manifest, ``proof_sha256``, a digest of the neighbours
    that prove the leaf, ``folded_root``, the root that follows from the row as
    it is now and these neighbours, and ``verified``, whether that is the root.
    Rows whose id or group the manifest does not have are not verified, and
    their other columns are null.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    now = _placed(_leaves(docs, columns, id_col, group_col), spark.read.parquet(f"{path}/index"))
    proofs = spark.read.parquet(f"{path}/proofs").withColumnRenamed("place", "run").drop("total")
    joined = now.withColumn("run", F.floor(F.col("place") / ARITY)).join(proofs, ["group", "run"], "left")
    slot = (F.col("place") % ARITY).cast("int")
    steps = F.when(F.col("total") == 1, F.col("steps")).otherwise(F.concat(F.array(_beside(slot)), "steps"))
    known = joined.select("id", "digest", "subroot", "root", F.get("slots", slot).alias("leaf"),
                          F.when(F.col("root").isNotNull(), steps).alias("steps"))
    sides = F.flatten(F.transform("steps", lambda s: F.array(s["left"], s["right"])))
    folded = F.aggregate("steps", F.col("digest"), lambda done, s: _digest(s["left"], done, s["right"]))
    return known.select(
        F.col("id").cast(id_type).alias(id_col),
        "leaf",
        "subroot",
        "root",
        F.when(F.col("root").isNotNull(), F.sha2(F.concat_ws("", sides), 256)).alias("proof_sha256"),
        folded.alias("folded_root"),
        F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
    )
