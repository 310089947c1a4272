"""Stable placement of records in weighted shards. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import saved

#: Shards of one rack, and racks of one region, in a full subtree.
RACK_SHARDS, REGION_RACKS = 2, 3


def topology(shards: int) -> list[list[list[int]]]:
    """Regions of racks of shards 0 to `shards` - 1; every subtree but the last is full."""
    racks = [list(range(i, min(i + RACK_SHARDS, shards))) for i in range(0, shards, RACK_SHARDS)]
    return [racks[i : i + REGION_RACKS] for i in range(0, len(racks), REGION_RACKS)]


def _draw(key: Column, level: str, number: Column, weight: Column) -> Column:
    """An exponential waiting time with rate `weight`, fixed by the key and the node.

    Of several nodes, each is the first with a chance in proportion to its weight, and
    a change of one weight leaves the order of all others as it was.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), number), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def shard_of(key: Column, shards: int) -> Column:
    """The shard (int) of each key, by a descent from region over rack to shard.

    At each level the child with the earliest draw wins; a child's weight is its number
    of shards. Keys move only into or out of subtrees whose weight changes. If
    `shards` fills all regions, one more shard opens a region of its own, so it takes
    keys only into itself.
    """
    tree = topology(shards)
    weights = F.array(*[F.array(*[F.lit(float(len(rack))) for rack in region]) for region in tree])
    first = F.array(*[F.array(*[F.lit(rack[0]) for rack in region]) for region in tree])

    def winner(level: str, options: Column, node: Column) -> Column:
        """Index of the earliest of `options` (weights), the children of `node`."""
        draws = F.transform(options, lambda w, i: F.struct(_draw(key, level, 1000 * node + i, w).alias("time"), i.alias("child")))
        return F.array_min(draws)["child"]

    region_weights = F.transform(weights, lambda racks: F.aggregate(racks, F.lit(0.0), lambda a, b: a + b))
    region = winner("region", region_weights, F.lit(0))
    place = F.transform(F.array(region), lambda r: F.struct(r.alias("region"), winner("rack", F.get(weights, r), r).alias("rack")))
    return F.get(
        F.transform(
            place,
            lambda p: F.get(F.get(first, p["region"]), p["rack"])
            + winner(
                "shard",
                F.array_repeat(F.lit(1.0), F.get(F.get(weights, p["region"]), p["rack"]).cast("int")),
                1000 * p["region"] + p["rack"],
            ),
        ),
        F.lit(0),
    ).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """`rows` with their `shard`, a `slot` numbered without gaps from 0 in each shard, and
    `grown_shard`, the shard if there were one more.

    Only the key and the number of shards decide the shard. Rows with a NULL key
    share one shard, as do repeated keys. Slots are numbered within the parts of a written
    copy and shifted by the counts of earlier parts, so no task holds a whole shard
    and a hot key does no harm. Columns of `rows` with these names are replaced.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = saved(
        rows.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1), "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("shard", "_part", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    return (
        placed.withColumn("slot", number.cast("long")).join(shifts, ["shard", "_part"])
        .withColumn("slot", F.col("slot") - 1 + F.col("_before")).select(*rows.columns, "shard", "slot", "grown_shard")
    )
