"""Removal of lines that many documents repeat.

Every line becomes a 128-bit hash of its key (trimmed, ASCII lower case). The hashes are range-partitioned
and sorted by hash, document (largest id first) and position, so the first document in each run of equal
hashes is the one that keeps the line; a stream over each range marks all later ones. A hash that crosses
ranges, such as a line found in a third of all documents, has its document count and keeper looked up in a
table with at most two rows per range. What leaves the stream is not text but one compressed keep bitmap
per changed document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import SPACES, ascii_lower, rows_apart, whole_text
from verdant.operators.sequence import PART, POS, range_sorted

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _changes(column: pa.Array, before) -> np.ndarray:
    """Where a value differs from the one above it (``before`` above the first); nulls are equal."""
    above = pa.concat_arrays([pa.array([before], column.type), column.slice(0, len(column) - 1)])
    same = pc.or_(pc.fill_null(pc.equal(column, above), False), pc.and_(pc.is_null(column), pc.is_null(above)))
    return ~same.to_numpy(zero_copy_only=False)


def _mark(batches):
    """Lines to drop in one range; a run is held back until its last row is seen."""
    names = ["id", "text_hash", "position"]
    held: pa.Table | None = None

    def judged(run_rows: pa.Table):
        rows = run_rows.combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        new_run = _changes(column("h1"), None) | _changes(column("h2"), None)
        new_run[0] = True
        new_document = new_run | _changes(column("id"), None)
        run = np.cumsum(new_run) - 1
        nth = np.cumsum(new_document)
        first = nth[new_run]
        documents = np.diff(np.append(first, nth[-1] + 1))
        crossing = column("documents")
        known = crossing.is_valid().to_numpy(zero_copy_only=False)
        count = np.where(known, crossing.fill_null(0).to_numpy(), documents[run])
        later = np.where(known, ~column("keeps").fill_null(False).to_numpy(zero_copy_only=False), nth > first[run])
        return rows.filter(pa.array((count >= column("min_documents")[0].as_py()) & later)).select(names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        # Rows of the last hash wait for the next batch, unless its totals are known already.
        last = rows.slice(rows.num_rows - 1)
        if last.column("documents")[0].as_py() is None:
            same = pc.and_(pc.equal(rows.column("h1"), last.column("h1")[0]),
                           pc.equal(rows.column("h2"), last.column("h2")[0]))
            whole = rows.num_rows - pc.sum(same).as_py()
        else:
            whole = rows.num_rows
        held = rows.slice(whole) if whole < rows.num_rows else None
        if whole:
            yield from judged(rows.slice(0, whole)).to_batches()
    if held is not None:
        yield from judged(held).to_batches()


def keep_bitmaps(df: DataFrame, id: str, text: str, min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id, text_hash, n_dropped, bitmap`` for each document that loses lines.

    ``bitmap`` is a zlib-compressed bit per line, 1 for lines that stay. Lines whose key has at least
    ``min_chars`` code points and occurs in at least ``min_documents`` documents stay only in the
    document with the largest id. ``text_hash`` tells apart rows that share an id; such rows count as
    one document, and so do all rows without an id, which come after every other.
    """
    texts = df.select(F.col(id).alias("id"), whole_text(text).alias("text"))
    lines = texts.select("id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    hashed = lines.where(F.length(key) >= min_chars).select(
        F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "id", "text_hash", "position")
    order = [F.col("h1"), F.col("h2"), F.col("id").desc_nulls_last(), F.col("text_hash"), F.col("position")]
    ranged = range_sorted(hashed, order)

    ends = ranged.groupBy(PART).agg(F.min_by(F.struct("h1", "h2"), POS).alias("first"),
                                    F.max_by(F.struct("h1", "h2"), POS).alias("last"))
    ends = ends.select(F.explode(F.array("first", "last")).alias("end")).select("end.*").distinct()
    crossing = (
        ranged.join(F.broadcast(ends), ["h1", "h2"])
        .groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("one").alias("documents"), F.max("id").alias("keeper"))
    )
    marked = (
        ranged.join(F.broadcast(crossing), ["h1", "h2"], "left")
        .select("h1", "h2", "id", "text_hash", "position", "documents",
                F.col("id").eqNullSafe(F.col("keeper")).alias("keeps"), F.lit(min_documents).alias("min_documents"))
        .mapInArrow(_mark, hashed.select("id", "text_hash", "position").schema)
    )

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        packed = []
        for dropped in positions:
            at = np.asarray(dropped.values)
            bits = np.ones((at.max() // 8 + 1) * 8, np.uint8)  # whole bytes: no bit means nothing
            bits[at] = 0
            packed.append(zlib.compress(np.packbits(bits).tobytes()))
        return pa.array(packed, pa.binary())

    dropped = marked.groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped"))
    return dropped.select("id", "text_hash", F.size("dropped").alias("n_dropped"), bitmap("dropped").alias("bitmap"))


@F.arrow_udf(T.StringType())
def kept_lines(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    """The lines of ``text`` whose bit is set, joined by line feeds; lines past the bitmap stay."""
    out = []
    for whole, packed in zip(text.to_pylist(), bitmap.to_pylist()):
        if packed is None:
            out.append(whole)
            continue
        lines = whole.split("\n")
        bits = np.ones(len(lines), bool)
        known = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:len(lines)]
        bits[:len(known)] = known
        out.append("\n".join(line for line, keep in zip(lines, bits) if keep))
    return pa.array(out, pa.string())


def drop_repeated_lines(df: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``df`` with repeated lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null text counts as one empty line and stays null; columns named ``n_lines`` or ``n_dropped`` are
    replaced. Every row stays, also one that loses all its lines (its text is then empty).
    """
    bitmaps = keep_bitmaps(df, id, text, min_chars, min_documents)
    rows = rows_apart(df, "n_lines", "n_dropped")
    value, key = F.col(f"row.`{text}`"), F.col(f"row.`{id}`")
    joined = rows.join(
        bitmaps, key.eqNullSafe(bitmaps["id"]) & (F.xxhash64(whole_text(value)) == bitmaps["text_hash"]), "left")
    changed = F.col("bitmap").isNotNull()
    kept = kept_lines(F.when(changed, value), "bitmap")
    return joined.select("row", F.size(F.split(whole_text(value), "\n", -1)).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(changed, kept).otherwise(value).alias("kept")).select(
        *[F.col("kept").alias(text) if f.name == text else F.col(f"row.`{f.name}`")
          for f in rows.schema["row"].dataType], "n_lines", "n_dropped")
