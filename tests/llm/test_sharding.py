"""Shard placement: slots, balance and movement when the tree grows."""

from collections import Counter

from pyspark.sql import functions as F

from marketlens.llm.sharding import assign_shards, topology


def test_slots_balance_and_growth(spark):
    rows = spark.range(0, 24000, 1, 7).withColumn("slot", F.lit("own"))
    rows = rows.union(rows.where("id < 50")).union(spark.createDataFrame([(None, "x")] * 3, "id long, slot string"))
    found = assign_shards(rows, "id", 24).collect()
    assert len(found) == 24053
    shards = Counter(r.shard for r in found)
    assert sorted(shards) == list(range(24))
    assert max(shards.values()) < 1.3 * min(shards.values())
    for shard, count in shards.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(count))
    moved = [r for r in found if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {24} and 600 < len(moved) < 1400
    placed = {}
    assert all(placed.setdefault(r.id, r.shard) == r.shard for r in found)


def test_placement_ignores_other_rows(spark):
    whole = {r.id: r.shard for r in assign_shards(spark.range(500), "id", 24).collect()}
    part = {r.id: r.shard for r in assign_shards(spark.range(100, 200, 1, 3), "id", 24).collect()}
    assert part == {i: whole[i] for i in range(100, 200)}
    assert assign_shards(spark.range(0), "id", 24).collect() == []


def test_topology_holds_every_shard_once():
    for shards in (1, 2, 5, 6, 7, 24, 25):
        assert [s for region in topology(shards) for rack in region for s in rack] == list(range(shards))
