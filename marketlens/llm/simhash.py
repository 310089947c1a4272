"""Near-duplicate documents by SimHash, linked through a forest of vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, saved

HASH_SEED = 42
#: Distinct fingerprints that a leaf of a tree holds on average.
LEAF_SIZE = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; zero when it has no word.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle. A bit is set when more than half of
    the shingles' XXH64 values, repeats included, have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed long; NULL counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _vantage_points(nodes: np.ndarray) -> np.ndarray:
    """A fixed random 32-bit point for each tree node: the node number, well mixed."""
    x = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) & np.uint64(0xFFFFFFFF)


def descend(halves: np.ndarray, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves that each 32-bit value must visit to meet all values within `radius`.

    Returns row numbers, leaf numbers and whether the leaf is the value's home. A
    node sends a value inside when its Hamming distance to the node's vantage
    point is at most 15 or 16 (by level; about half of all values). By the
    triangle inequality a match lies across the border only if the value itself is
    within `radius` of the border; other branches are pruned.
    """
    rows, nodes, home = np.arange(len(halves)), np.ones(len(halves), np.int64), np.ones(len(halves), bool)
    for level in range(depth):
        distance = np.bitwise_count(halves[rows] ^ _vantage_points(nodes)).astype(np.int64)
        border = 15 + level % 2
        outside = distance > border
        across = np.where(outside, distance - radius <= border, distance + radius > border)
        nodes = 2 * nodes + outside
        rows, nodes, home = np.r_[rows, rows[across]], np.r_[nodes, nodes[across] ^ 1], np.r_[home, np.zeros(across.sum(), bool)]
    return rows, nodes, home


def link_within(values: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within one leaf, all values at most `max_bits` apart.

    Distances are exact, over all 64 bits. Instead of every pair, each linked value
    is returned with the smallest value of its group.
    """
    homes = np.unique(values[home])
    values = np.unique(values)
    linked = np.zeros(len(values), bool)
    step = max(1, (1 << 21) // max(1, len(homes)))
    for at in range(0, len(values), step):
        near = np.bitwise_count(values[at : at + step, None] ^ homes) <= max_bits
        own = np.isin(values[at : at + step], homes)
        linked[at : at + step] = near.sum(axis=1) > own
        linked[np.searchsorted(values, homes[near[~own].any(axis=0)])] = True
    rest, left, right = values[linked], [], []
    while len(rest):
        group, frontier, rest = [rest[:1]], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            reached = np.zeros(len(rest), bool)
            for at in range(0, len(frontier), 64):
                reached |= (np.bitwise_count(frontier[at : at + 64, None] ^ rest) <= max_bits).any(axis=0)
            frontier, rest = rest[reached], rest[~reached]
            group.append(frontier)
        members = np.concatenate(group)[1:]
        left.append(members)
        right.append(np.full(len(members), group[0][0]))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fingerprint` at most `max_bits` apart.

    Values at most r bits apart are at most r // 2 apart in one 32-bit half, so each
    half has a tree searched with that small radius, on which the triangle bounds
    prune. The leaves are shards: each value goes to its home leaf and visits the
    leaves across near borders. The depth follows the number of values, so a leaf
    keeps its size on any input.
    """
    count = fingerprints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count) / LEAF_SIZE))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for half in (0, 1):
                rows, leaves, home = descend((values >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF), depth, max_bits // 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * leaves + half), pa.array(values[rows].view(np.int64)), pa.array(home)], ["leaf", "value", "home"]
                )

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        left, right = link_within(leaf["value"].to_numpy().view(np.uint64), leaf["home"].to_numpy(), max_bits)
        return pd.DataFrame({"a": left.view(np.int64), "b": right.view(np.int64)})

    return (
        fingerprints.select("fingerprint").mapInArrow(route, "leaf long, value long, home boolean")
        .groupBy("leaf").applyInPandas(search, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for each row of `docs`.

    Rows whose fingerprints differ in at most `max_bits` bits are linked; the
    component is the smallest id reachable over links. Exact copies and documents
    without words (fingerprint zero) are linked like any others. A NULL text counts
    as empty. Repeated rows give repeated results; a component whose rows all lack an
    id has a NULL component. Other columns are ignored.
    """
    rows = saved(docs.select(F.col(id_column).alias("id"), simhash(text_column, shingle_words).alias("fingerprint")))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` without near duplicates: of each component the document with the smallest id stays.

    Rows without an id can't be told apart and stay. If the staying id is on several
    rows, one of them stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    keep = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    keep = saved(keep)
    once = docs.join(keep.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(keep.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(docs.columns)
