"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is cut into pre-tokens, each of which is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a Python worker remembers before it drops the older half, and learns in one call.
CACHE_SIZE, LEARN_AT_ONCE = 250_000, 20_000
#: sentencepiece works on characters: byte b becomes the character U+0100 + b.
BYTE_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}
#: The same in UTF-16, but for byte 0xFF a character that no piece holds.
WIDE_CHARACTERS = np.array([*range(0x100, 0x1FF), 0x200], "<u2")


def read_ranks(spark: SparkSession, path: str | None = None) -> list[bytes]:
    """The pieces of a rank file (base64 piece, rank per line), by rank.

    `path` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR. The
    ranks must run from 0 without gaps.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: a varint, a float or bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def model_bytes(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i + 1 is `pieces[i]`, scored -i.

    Piece 0 is the unknown piece, which no text reaches when all 256 bytes are in the
    vocabulary. The text is normalised by identity: no added prefix, no escaped or
    removed white space.
    """
    normal, unknown, bpe = 1, 2, 2
    out = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))]
    out += [_field(1, _field(1, p.decode("latin-1").translate(BYTE_CHARACTERS).encode()) + _field(2, -float(i)) + _field(3, normal)) for i, p in enumerate(pieces)]
    trainer = _field(3, bpe) + _field(4, len(pieces) + 1)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*out, _field(2, trainer), _field(3, normalizer)])


class Encoder:
    """Token ids of texts. Ids of recent pre-tokens are remembered as packed 32-bit numbers."""

    def __init__(self, pieces: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(pieces))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def learn(self, tokens: list[str]) -> None:
        """Encode pre-tokens in one call, with a character between them that is in no piece."""
        for at in range(0, len(tokens), LEARN_AT_ONCE):
            part = tokens[at : at + LEARN_AT_ONCE]
            text = np.frombuffer(b"\xff".join(map(str.encode, part)), np.uint8)  # a byte that UTF-8 never uses
            ids = self.model.encode(WIDE_CHARACTERS[text].tobytes().decode("utf-16-le"), return_type="numpy")
            ends = [*(4 * np.flatnonzero(ids == 0)).tolist(), 4 * len(ids)]
            packed, start = (ids - 1).astype("<i4").tobytes(), 0
            for token, end in zip(part, ends):
                self.known[token] = packed[start:end]
                start = end + 4

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text. New pre-tokens are learned once for about a megabyte of text."""
        waiting: list[list[str]] = []
        size = 0
        for text in chain(texts, [None]):
            if text is not None:
                waiting.append(self.split(text))
                size += len(text)
            if text is None or size >= 1 << 20:
                if len(self.known) > CACHE_SIZE:
                    for token in list(islice(self.known, CACHE_SIZE // 2)):
                        del self.known[token]
                self.learn(list(set(chain.from_iterable(waiting)).difference(self.known)))
                for tokens in waiting:
                    yield b"".join(map(self.known.__getitem__, tokens))
                waiting, size = [], 0


def encode(text: Column | str, pieces: list[bytes]) -> Column:
    """The token ids (array<int>) of a text column, without special tokens; NULL gives none.

    The function is declared nondeterministic only so that Spark evaluates it once where
    its result is used several times.
    """
    worker: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        if not worker:
            worker.append(Encoder(pieces))
        found, offsets = bytearray(), [0]
        for packed in worker[0].encode(text.as_py() or "" for text in texts):
            found += packed
            offsets.append(len(found) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return ids.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def decode(ids: Column | str, pieces: list[bytes]) -> Column:
    """The bytes that token ids stand for; NULL gives none. An unknown id raises an error."""

    @F.arrow_udf("binary")
    def data(arrays: pa.Array) -> pa.Array:
        arrays = arrays.fill_null([])
        taken = pa.array(pieces, pa.binary()).take(arrays.flatten())
        ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1]
        lengths = arrays.value_lengths().to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
        return pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(offsets), taken.buffers()[2]])

    return data(F.col(ids) if isinstance(ids, str) else ids)
