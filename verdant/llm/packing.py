"""Packing of tokenised documents into sequences of bounded length by the sum-of-squares rule.

Each piece goes where the sum over all gaps of (number of open sequences with that gap) squared becomes
smallest, a new sequence being one of the choices. That keeps many different gaps open, so that most later pieces find one that
fits. A document longer than a sequence is cut; all of its pieces but the first fill a sequence each, and only the first needs a place.

Documents are dealt to blocks by a hash, and each block is packed on its own. What a piece carries along (its token ids, or
only their checksum) is up to the caller, who makes the blocks smaller for wider rows.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import rows_apart, whole_text

LENGTH = 1024
END = 2
#: Width in tokens of the size classes that pieces are placed by.
SIZE_CLASS = 128
#: Documents packed together when rows are narrow, and when they carry their token ids.
BLOCK_DOCUMENTS = 100_000
BLOCK_DOCUMENTS_WITH_IDS = 10_000
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The one string that the vocabulary has an id for as a whole.
SPECIAL = {"<|endoftext|>": 50256}


@functools.cache
def byte_pair_encoding(folder: str, special: bool = False) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder``, loaded once per process.

    Every text is ordinary text to it unless ``special``, which lets ``SPECIAL`` strings be encoded as their ids.
    """
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL if special else {})


def cuts(total: int, length: int = LENGTH) -> list[int]:
    """Where the pieces of a document of ``total`` tokens start and, last, where it ends."""
    return [0, *range(total % length or length, total, length), total] if total else []


def token_pieces(df: DataFrame, text: str = "text", length: int = LENGTH, end: int = END, folder: str | None = None,
                 with_ids: bool = True) -> DataFrame:
    """One row per piece: the columns of ``df`` but ``text``, then ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document is its token ids plus ``end``; a null text has only that. ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit numbers. A ``SPECIAL`` string in a text becomes its id, as with the tokenizer's own library. ``folder`` holds the vocabulary (default: ``TOKENIZER_DIR`` where the task runs).
    """
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    kind = T.ArrayType(T.StructType(fields))

    @F.arrow_udf(kind)
    def pieces(texts: pa.Array) -> pa.Array:
        encoding = byte_pair_encoding(folder or os.environ["TOKENIZER_DIR"], special=True)
        counts, columns = [0], [[] for _ in fields]
        for value in texts:
            ids = np.append(encoding.encode_to_numpy(value.as_py(), allowed_special="all"), end).astype("<u4")
            at = cuts(len(ids), length)
            for piece, (a, b) in enumerate(zip(at, at[1:])):
                for column, x in zip(columns, (piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b].view("i4"))):
                    column.append(x)
            counts.append(len(columns[0]))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()),
                                        pa.StructArray.from_arrays(arrays, [f.name for f in fields]))

    rows = rows_apart(df, *[f.name for f in fields])
    found = rows.select("row", F.explode(pieces(whole_text(F.col(f"row.`{text}`")))).alias("found"))
    return found.select("row.*", "found.*").drop(text)


class SumOfSquares:
    """Open sequences by gap; ``place`` picks one for a piece and returns its number and the tokens in it."""

    def __init__(self, length: int = LENGTH):
        self.length, self.opened = length, 0
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = np.zeros(length + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        # What each choice adds to the sum of squares, by the gap it leaves; full sequences no longer count.
        left, taken = self.count[:self.length - size + 1], self.count[size:]
        change = 2 * (left - taken + 1)
        change[0] = 1 - 2 * taken[0]
        change[taken == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        fresh = 2 * left[-1] + 1 if size < self.length else 0
        if taken[best] and change[best] <= fresh:
            gap = best + size
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        else:
            gap, sequence = self.length, self.opened
            self.opened += 1
        if gap > size:
            self.open[gap - size].append(sequence)
            self.count[gap - size] += 1
        return sequence, self.length - gap


def blocks_for(documents: DataFrame, with_ids: bool) -> int:
    """How many blocks to pack ``documents`` in, from their number alone (nothing is tokenised for it)."""
    return max(1, -(-documents.count() // (BLOCK_DOCUMENTS_WITH_IDS if with_ids else BLOCK_DOCUMENTS)))


def pack(pieces: DataFrame, by: list[str], blocks: int = 1, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for their column ``length``.

    ``by`` names the columns that tell documents apart; ``blocks_for`` tells how many blocks suit them. Offsets in a sequence are gapless from 0. Pieces are
    placed by size class, the largest first, and in random order within a class: the rule needs variety to keep many gaps
    open, and small pieces last to fill them. An empty table gives an empty table.
    """
    rows = rows_apart(pieces, "sequence_id", "offset")
    schema = T.StructType([rows.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        number, bins = None, None
        for batch in batches:
            placed = []
            for at, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != number:
                    number, bins = at, SumOfSquares(length)
                sequence, offset = bins.place(size)
                placed.append(((at << 40) + sequence, offset))
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                                             names=schema.names)

    keys = [F.col(f"row.`{c}`") for c in by]
    size, ties = F.col("size"), [*keys, F.col("row.start")]
    return (
        rows.select(F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int").alias("block"), F.col("row.length").cast("int").alias("size"), "row")
        .repartitionById(blocks, F.col("block")).sortWithinPartitions("block", F.floor(size / SIZE_CLASS).desc(), F.xxhash64(*ties), *ties)
        .mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
    )
