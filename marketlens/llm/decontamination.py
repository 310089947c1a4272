"""Benchmark items inside documents, found by exact pieces and verified by edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import saved

#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000


def normalised(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """(offset, piece) of `errors` + 1 pieces of nearly equal length.

    An occurrence with at most `errors` edits leaves at least one of them unchanged.
    """
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def best_distance(item: str, text: str) -> int:
    """Fewest edits between `item` and any substring of `text`.

    Myers' bit-parallel algorithm: bit i of the vectors says whether the distance rises
    or falls from row i to row i + 1 of the edit table; one step per character of `text`.
    """
    length = len(item)
    if not length:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    mask, last = (1 << length) - 1, 1 << (length - 1)
    rise, fall, score = mask, 0, length
    best = score
    for c in text:
        match = places.get(c, 0)
        diagonal = (((match & rise) + rise) ^ rise) | match | fall
        up, down = fall | ~(diagonal | rise) & mask, rise & diagonal
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = up << 1 & mask, down << 1 & mask
        rise, fall = down | ~(diagonal | up) & mask, up & diagonal
    return best


class Matcher:
    """All pieces of a block of items in one Aho-Corasick automaton."""

    def __init__(self, items: dict[str, list[int]], error_rate: float):
        self.items, self.errors = items, {item: int(len(item) * error_rate) for item in items}
        found: dict[str, list[tuple[int, str]]] = {}
        for item in items:
            for offset, piece in pieces(item, self.errors[item]):
                found.setdefault(piece, []).append((offset, item))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Fewest edits by item id, for the items that occur in `text` within their error budget."""
        text = normalised(text)
        best: dict[str, int] = {}
        seen: set[tuple[str, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for offset, item in places:
                errors, start = self.errors[item], end + 1 - length - offset
                slot = start // (errors + 1)  # hits of one occurrence start within `errors` of each other
                if best.get(item) == 0 or (item, slot) in seen:
                    continue
                seen.add((item, slot))
                first = slot * (errors + 1)
                window = text[max(0, first - errors) : max(0, first + 3 * errors + 1 + len(item))]
                if (distance := best_distance(item, window)) <= errors:
                    best[item] = min(distance, best.get(item, distance))
        return {i: distance for item, distance in best.items() for i in self.items[item]}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_characters: int = 50) -> DataFrame:
    """(doc_id, item_id, distance) for each benchmark item that occurs in a document.

    An item occurs when some part of the text equals it but for edits of at most
    `error_rate` of its characters, in lower case and with single spaces. Whole texts are
    searched. The items are sent to the tasks in blocks of at most BLOCK_CHARACTERS,
    one pass over the documents each, so a large benchmark costs passes and not memory.

    Items with a NULL text or under `min_characters` are too short to tell a leak from
    common wording and match nothing; items with equal texts match alike. A NULL document
    text matches nothing. Repeated documents repeat their rows. Other columns are ignored.
    """
    found = None
    for items in _blocks(benchmark, min_characters):
        worker: list[Matcher] = []

        def search(batches: Iterator[pa.RecordBatch], items=items, worker=worker) -> Iterator[pa.RecordBatch]:
            worker = worker or [Matcher(items, error_rate)]
            for batch in batches:
                rows = [
                    (doc.as_py(), item, distance)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for item, distance in worker[0].matches(text.as_py() or "").items()
                ]
                columns = list(zip(*rows)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())], ["doc_id", "item_id", "distance"])

        id_type = docs.schema["doc_id"].dataType.simpleString()
        part = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, item_id long, distance int")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.where("false").select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("distance"))
    return found


def _blocks(benchmark: DataFrame, min_characters: int) -> Iterator[dict[str, list[int]]]:
    """Items by normalised text, in blocks of bounded size, read one partition at a time."""
    block: dict[str, list[int]] = {}
    size = 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        text = normalised(row.text)
        if len(text) >= min_characters:
            block.setdefault(text, []).append(row.item_id)
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """`docs` without the documents that hold a benchmark item. Rows without an id stay."""
    leaks = saved(find_benchmark(docs, benchmark, error_rate).select("doc_id").where("doc_id is not null").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
