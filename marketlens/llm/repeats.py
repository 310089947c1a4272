"""Removal of long passages that occur more than once, found in merged Burrows-Wheeler orders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the strings whose hashes route windows to shards.
GRAM = 32
#: Bytes of text, and segments, that a task works on at a time.
CHUNK_BYTES, CHUNK_SEGMENTS = 1 << 20, 20_000
#: Repeated segments that a task remembers before it starts afresh.
KNOWN_SEGMENTS = 200_000
#: Different segments of one anchor above which its windows are counted singly, and the share of texts (one in so many) that tells.
CROWDED, SAMPLED = 20_000, 16
#: Fills segments beyond their text; no UTF-8 text has this byte.
FILLER = 0xFF


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position on."""
    count = len(data) - GRAM + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = np.zeros(count, np.uint64)
    for at in range(0, GRAM, 8):
        mixed = (mixed ^ words[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the `length`-byte windows of texts laid end to end by an anchor inside them.

    A window's anchor is its GRAM-byte string with the smallest hash, the first of equal
    ones, so equal windows have equal anchors at the same offset. Returns the anchor's
    hash and position and the first and last window start of each group; `ends` are the
    positions where texts end.
    """
    hashes = _gram_hashes(data)
    width = length - GRAM + 1
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    table = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    table[: len(keys)] = keys
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    place = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)
    inside = np.ones(count, bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside)
    place = place[starts].astype(np.int64)
    if not len(place):
        return hashes[:0].view(np.int64), place, starts, starts
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    last = np.r_[new[1:], len(place)] - 1
    return hashes[place[new]].view(np.int64), place[new], starts[new], starts[last]


def repeated_windows(segments: np.ndarray, length: int) -> np.ndarray:
    """Which `length`-byte windows of aligned segments (rows) equal the same columns of another row.

    The segments of all shards are merged into one Burrows-Wheeler order, refined column
    by column: rows sorted by the text before a column are interleaved anew by a
    stable partition on each of its bits, which sorts them by the text up to and with
    the column; nothing is sorted again. Next to each row the column is kept from which it
    agrees with the row before it: a range maximum of the former values. The longest
    agreement of a row is with a neighbour, so a window is repeated if and only if a
    neighbour agrees for `length` columns.
    """
    rows, columns = segments.shape
    found = np.zeros((rows, columns - length + 1), bool)
    order, since = np.arange(rows), np.zeros(rows, np.int32)
    for column in range(columns):
        octets = np.ascontiguousarray(segments[:, column])
        differing = int(np.bitwise_or.reduce(octets) ^ np.bitwise_and.reduce(octets))
        for bit in range(8):
            if not differing >> bit & 1:
                continue
            ones = (octets[order] >> bit & 1).astype(bool)
            parts = []
            for side in (np.flatnonzero(~ones), np.flatnonzero(ones)):
                agreed = np.maximum.reduceat(since[: side[-1] + 1], np.r_[0, side[:-1] + 1])
                agreed[0] = column + 1
                parts.append(agreed)
            order, since = np.r_[order[~ones], order[ones]], np.concatenate(parts)
        since[0] = column + 1
        if column >= length - 1:
            same = since <= column + 1 - length
            found[order[same], column + 1 - length] = True
            found[order[:-1][same[1:]], column + 1 - length] = True
    return found


def _cut(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, bytes) in chunks; long texts in slices that share length - 1 bytes."""
    chunk, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), CHUNK_BYTES):
            piece = text[at : at + CHUNK_BYTES + length - 1]
            chunk.append((number, at, piece))
            size += len(piece)
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _digests(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each segment, given by its first and last window start."""
    return np.array([xxhash.xxh3_64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())], np.uint64).view(np.int64)


def _times(bodies: np.ndarray, weights: np.ndarray, known: set[int]) -> np.ndarray:
    """How often each body occurs, or 0 for a copy of one that was counted before; repeated ones become `known`."""
    number, times = Counter(), []
    for body, weight in zip(bodies.tolist(), weights.tolist()):
        number[body] += weight
    for body in bodies.tolist():
        times.append(0 if body in known else number[body])
        if number[body] > 1:
            known.add(body)
    return np.array(times, np.int32)


def crowded_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Hashes of the anchors with more than about CROWDED different segments.

    They are estimated from a sample of the texts. The estimate decides only how an
    anchor's windows are compared, not which are found.
    """

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _cut(batch.column("text").to_pylist(), length):
                data = b"".join(piece for _, _, piece in chunk)
                grams, _, first, last = anchors(np.frombuffer(data, np.uint8), np.cumsum([len(piece) for _, _, piece in chunk]), length)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(_digests(data, first, last, length))], ["gram", "body"])

    sample = texts.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0)
    counts = sample.mapInArrow(list_segments, "gram long, body long").distinct().groupBy("gram").agg(F.count("*").alias("n"))
    return np.array([row.gram for row in counts.where(F.col("n") > CROWDED // SAMPLED).collect()], np.int64)


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """(key, start, stop) of repeated byte ranges in `texts` (key, text), whose texts all differ.

    1. Windows are grouped by an anchor; each group is a segment of text, known by a hash.
       Anchors that occur only once can hold no repetition. Of equal segments a task sends
       one to be counted, with their number; the others are known to be repeated
       and are spread over all shards, so a common passage costs a shard a row per task.
    2. Equal segments are repeated as a whole. One of them stands for all from here on, so
       a passage that many texts share does not fill a shard.
    3. Segments with equal anchors but other text go to the shard of the anchor's hash,
       which merges them, aligned at their anchors, and returns the repeated ranges.

    A passage that many texts share amid different text gives one anchor more segments than
    a shard can merge. Each window of such a crowded anchor is a segment of its own, with a
    shard of its own, so that step 1 settles it.
    """
    width = length - GRAM + 1
    crowded = crowded_anchors(texts, length)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        known_windows: set[int] = set()
        for batch in batches:
            for chunk in _cut(batch.column("text").to_pylist(), length):
                sizes = np.array([len(piece) for _, _, piece in chunk])
                ends = np.cumsum(sizes)
                data = b"".join(piece for _, _, piece in chunk)
                grams, place, first, last = anchors(np.frombuffer(data, np.uint8), ends, length)
                bodies = _digests(data, first, last, length)
                times = _times(bodies, np.ones_like(bodies), known)
                split = np.isin(grams, crowded) & (times > 0)
                if split.any():
                    counts = np.where(split, last - first + 1, 1)
                    source = np.repeat(np.arange(len(first)), counts)
                    single = split[source]
                    grams, bodies, times = grams[source], bodies[source], times[source]
                    first = first[source] + np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
                    last, place = np.where(single, first, last[source]), np.where(single, first, place[source])
                    bodies[single] = _digests(data, first[single], last[single], length)
                    times[single] = _times(bodies[single], times[single], known_windows)
                    grams[single] ^= bodies[single]
                    # Neighbouring windows that are known to be repeated go on as one segment.
                    settled = single & (times == 0)
                    heads = np.flatnonzero(~(settled & np.r_[False, settled[:-1] & (source[1:] == source[:-1])]))
                    last = last[np.r_[heads[1:], len(last)] - 1]
                    grams, bodies, times, first, place = (x[heads] for x in (grams, bodies, times, first, place))
                owner = np.searchsorted(ends, first, "right")
                start = first - (ends - sizes)[owner] + np.array([at for _, at, _ in chunk])[owner]
                numbers = pa.array(np.array([n for n, _, _ in chunk])[owner])
                packed = start << 32 | (last - first) << 16 | place - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(numbers), pa.array(grams), pa.array(bodies), pa.array(packed), pa.array(times)],
                    ["key", "gram", "body", "packed", "times"],
                )
                for seen in (known, known_windows):
                    if len(seen) > KNOWN_SEGMENTS:
                        seen.clear()

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch.column("key"), batch.column("text"), batch.column("found")):
                data, packed = text.as_py(), found.values.field("packed").to_numpy()
                segments = [data[p >> 32 : (p >> 32) + (p >> 16 & 0xFFFF) + length] for p in packed.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(packed), pa.binary()), found.values.field("gram"), pa.array(packed), pa.array(segments, pa.binary())],
                    ["key", "gram", "packed", "segment"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= CHUNK_SEGMENTS:
                table = pa.Table.from_batches(held).combine_chunks()
                grams = table["gram"].to_numpy()
                done = int(np.searchsorted(grams, grams[-1]))  # the last anchor may go on in the next batch
                if done:
                    yield from ranges(table.slice(0, done))
                held = table.slice(done).to_batches()
        if held:
            yield from ranges(pa.Table.from_batches(held))

    def ranges(table: pa.Table) -> Iterator[pa.RecordBatch]:
        packed = table["packed"].to_numpy()
        column = width - 1 - (packed & 0xFFFF)
        aligned = np.full((len(packed), width - 1 + length), FILLER, np.uint8, order="F")
        for row, (at, segment) in enumerate(zip(column.tolist(), table["segment"].to_pylist())):
            aligned[row, at : at + len(segment)] = np.frombuffer(segment, np.uint8)
        found = repeated_windows(aligned, length)
        places = np.arange(found.shape[1])
        found &= (places >= column[:, None]) & (places <= (column + (packed >> 16 & 0xFFFF))[:, None])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), stop = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        offset = (packed >> 32)[row] - column[row]
        yield pa.RecordBatch.from_arrays(
            [table["key"].combine_chunks().take(pa.array(row)), pa.array(offset + start), pa.array(offset + stop - 1 + length)], ["key", "start", "stop"]
        )

    equal = Window.partitionBy("gram", "body")
    found = (
        texts.mapInArrow(find_anchors, "key binary, gram long, body long, packed long, times int")
        .withColumn("gram", F.when(F.col("times") == 0, F.xxhash64("key", "packed")).otherwise(F.col("gram"))).repartition("gram")
        .withColumn("copy", F.row_number().over(equal.orderBy("key", "packed"))).withColumn("equal", F.count("*").over(equal))
        .withColumn("copies", F.sum("times").over(equal)).withColumn("sharing", F.count("*").over(Window.partitionBy("gram")))
    )
    start = F.shiftright("packed", 32)
    whole = found.where("times = 0 or copies > 1").select("key", start.alias("start"), (start + F.shiftright("packed", 16).bitwiseAND(0xFFFF) + length).alias("stop"))
    open_segments = found.where("copy = 1 and sharing > equal and times > 0").groupBy("key").agg(F.collect_list(F.struct("gram", "packed")).alias("found"))
    segments = texts.join(open_segments, "key").select("key", "text", "found").mapInArrow(cut_segments, "key binary, gram long, packed long, segment binary")
    merged = segments.repartition("gram").sortWithinPartitions("gram").mapInArrow(merge, "key binary, start long, stop long")
    return merged.unionByName(whole)


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """`docs` with `kept_text` in place of `text`, and n_bytes, n_removed and n_spans.

    Texts are UTF-8 bytes; every byte of a `length`-byte string that starts anywhere else
    too, in the same or another document, is removed. Strings are judged on the texts as
    given, occurrences may overlap, and none crosses documents. `kept_text` is binary, as
    a cut may split a character; with `whole_characters` the rest of such a character goes
    too. n_spans counts the maximal runs removed.

    A NULL text counts as empty and texts under `length` bytes stay whole. Repeated rows
    are copies of each other, so they lose everything if long enough. Copies are found
    first, and one text stands for all of them. Columns with the added names are replaced.
    """
    if not GRAM + 8 <= length <= 0xFFFF:
        raise ValueError(f"length must be from {GRAM + 8} to {0xFFFF} bytes")
    made = ["kept_text", "n_bytes", "n_removed", "n_spans"]
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop(*made).withColumn("_key", F.unhex(F.md5(text)))
    texts = rows.select(F.col("_key").alias("key"), text.cast("binary").alias("text")).where("key is not null").groupBy("key").agg(F.first("text").alias("text"))
    copies = rows.select("_key", F.octet_length(text).alias("stop")).where(F.col("stop") >= length).groupBy("_key").agg(F.count("*").alias("n"), F.first("stop").alias("stop"))
    whole = copies.where("n > 1").select(F.col("_key").alias("key"), F.lit(0).cast("long").alias("start"), F.col("stop").cast("long").alias("stop"))
    ranges = find_repeats(texts, length).unionByName(whole).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))

    @F.arrow_udf("struct<kept_text: binary, n_spans: bigint>")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, found in zip(texts, ranges):
            data, parts, at, count = text.as_py() or b"", [], 0, 0
            for start, stop in zip(*(found.values.field(i).to_pylist() for i in (0, 1))) if found.is_valid else ():
                if start > at or not count:
                    parts.append(data[at:start])
                    count += 1
                at = max(at, stop)
            parts.append(data[at:])
            left = b"".join(parts)
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and count else left)
            spans.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["kept_text", "n_spans"])

    # The texts stay where the first shuffle put them; a text that goes as a whole is not sent to its copies.
    n_bytes = F.octet_length("text").cast("long")
    gone = F.coalesce(F.exists("ranges", lambda r: (r["start"] == 0) & (r["stop"] == n_bytes)), F.lit(False))
    judged = texts.join(ranges, "key", "left").select(
        F.col("key").alias("_key"), F.when(~gone, F.col("text")).alias("_text"), n_bytes.alias("n_bytes"), F.col("ranges").alias("_ranges")
    )
    others = [c for c in docs.columns if c not in (*made, "text")]
    found = rows.drop("text", "_text", "_ranges").join(judged, "_key").withColumn("_made", remove("_text", "_ranges"))
    return found.select(*others, "_made.kept_text", "n_bytes", (F.col("n_bytes") - F.octet_length("_made.kept_text")).alias("n_removed"), "_made.n_spans")


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """`docs` with the repeated passages cut out of `text`, and `n_chars` to match.

    A character that a cut split is left out whole. All rows and columns stay.
    """
    found = remove_repeats(docs, length, whole_characters=True).withColumn("text", F.col("kept_text").cast("string"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
