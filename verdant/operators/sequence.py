"""Ordered scans that stay balanced when one key holds a large share of rows.

A ``Window.partitionBy(key)`` sends every row of a key to one task; a plant
holding a third of all readings would then be sorted and scanned by a single
task. The scans here instead:

1. range-partition the rows on ``(key, order...)`` so that a hot key is cut
   into many contiguous ranges, sort each range, tag every row with its
   range number and position, and checkpoint the result to the shared
   checkpoint folder (so retried stages see identical ranges);
2. run the scan inside each range with vectorised Arrow/NumPy code;
3. stitch the ranges together through a carry table holding one row per
   range (its size is bounded by the partition count, not by the data),
   broadcast back onto the rows.

Provided scans: a global position (``global_position``), the previous row
of the same key (``with_previous``), the last non-null value so far
(``with_forward_fill``) and an exponentially weighted moving average
(``with_ewma``).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.pandas.types import to_arrow_schema

from verdant.session import checkpoint_root

PART = "_part"
POS = "_pos"


def _scan_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def range_sorted(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Rows in global ``order``: range ``_part`` and position ``_pos`` within it.

    ``_pos`` comes from ``monotonically_increasing_id``, whose low 33 bits are
    the row's index inside its partition. The result is checkpointed, so
    every later job reads the same ranges even after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    n = _scan_partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn(PART, F.spark_partition_id()).withColumn(
        POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    return tagged.checkpoint(eager=True)


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ``order`` without a single-task sort.

    Counts per range (one row per range) give each range its offset, a table
    whose size is bounded by the partition count and is broadcast.
    """
    ranged = range_sorted(df, order, num_partitions)
    counts = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), PART)
        .withColumn(name, F.col("_offset") + F.col(POS) + F.lit(1))
        .drop(PART, POS, "_offset")
    )


def _order_columns(key: str, order: list) -> list[Column]:
    cols = [F.col(key).asc()]
    for o in order:
        cols.append(F.col(o).asc() if isinstance(o, str) else o)
    return cols


# ---------------------------------------------------------------------------
# previous row of the same key


def _shift(arr: pa.Array, first) -> pa.Array:
    """``arr`` shifted down by one, ``first`` in front."""
    head = pa.array([first], type=arr.type)
    return pa.concat_arrays([head, arr.slice(0, len(arr) - 1)]) if len(arr) else arr


def with_previous(df: DataFrame, key: str, order: list, columns: list[str],
                  prefix: str = "prev_", num_partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c``: value of ``c`` on the previous row of the same ``key``.

    Rows of a key are taken in ``order`` (column names ascending, or sort
    columns); the first row of a key gets nulls.
    """
    ranged = range_sorted(df, _order_columns(key, order), num_partitions)
    # The last row of every range, offered to the next non-empty range.
    last = ranged.groupBy(PART).agg(F.max_by(F.struct(key, *columns), POS).alias("_last"))
    prev = Window.orderBy(PART)
    carry = last.select(PART, F.lag("_last").over(prev).alias("_carry"))
    carry = carry.select(PART, *[F.col("_carry")[c].alias(f"_c_{c}") for c in [key, *columns]])

    joined = ranged.join(F.broadcast(carry), PART, "left")
    fields = [f for f in joined.schema.fields if not f.name.startswith("_c_")]
    out_schema = T.StructType(fields + [
        T.StructField(prefix + c, ranged.schema[c].dataType, True) for c in columns
    ])
    carry_names = [f"_c_{c}" for c in [key, *columns]]
    keep = [f.name for f in fields]

    def scan(batches):
        state = None  # (key, values) of the last row already seen in this range
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if state is None:
                state = tuple(batch.column(n)[0].as_py() for n in carry_names)
            keys = batch.column(key)
            prev_keys = _shift(keys, state[0])
            same = pc.fill_null(pc.equal(keys, prev_keys), False)
            out = [batch.column(n) for n in keep]
            for i, c in enumerate(columns):
                shifted = _shift(batch.column(c), state[i + 1])
                out.append(pc.if_else(same, shifted, pa.nulls(len(shifted), type=shifted.type)))
            state = tuple(batch.column(n)[batch.num_rows - 1].as_py() for n in [key, *columns])
            yield pa.RecordBatch.from_arrays(out, names=out_schema.names)

    return joined.mapInArrow(scan, out_schema).drop(PART, POS)


# ---------------------------------------------------------------------------
# last non-null value so far, per key


def _segment_starts(keys: np.ndarray, first_continues: bool) -> np.ndarray:
    starts = np.ones(len(keys), dtype=bool)
    if len(keys) > 1:
        starts[1:] = keys[1:] != keys[:-1]
    if len(keys):
        starts[0] = not first_continues
    return starts


CARRIED = -2  # marker: take the value carried in from before the batch
NONE = -1  # marker: no value


def _fill_sources(valid: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each row, the index of the last valid row of its segment so far.

    ``CARRIED`` for rows of a leading segment that continues from before the
    batch and has seen no valid row yet; ``NONE`` when there is no value.
    """
    n = len(valid)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    idx = np.arange(n)
    last_valid = np.maximum.accumulate(np.where(valid, idx, -1))
    seg_start = np.maximum.accumulate(np.where(starts, idx, 0))
    found = last_valid >= seg_start
    lead = (seg_start == 0) & (not starts[0])
    return np.where(found, last_valid, np.where(lead, CARRIED, NONE))


def with_forward_fill(df: DataFrame, key: str, order: list, columns: list[str],
                      prefix: str = "last_", num_partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c``: the last non-null ``c`` of the same key up to this row."""
    ranged = range_sorted(df, _order_columns(key, order), num_partitions)
    key_type = ranged.schema[key].dataType
    summary_schema = T.StructType(
        [T.StructField(PART, T.IntegerType()), T.StructField("_first_key", key_type),
         T.StructField("_last_key", key_type)]
        + [T.StructField(f"_v_{c}", ranged.schema[c].dataType) for c in columns]
    )
    summary_arrow = to_arrow_schema(summary_schema)

    def summarise(batches):
        """Per range: first and last key, and each column's last non-null
        value within the range's trailing key segment."""
        part = first_key = last_key = None
        last_vals = {c: None for c in columns}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = batch.column(PART)[0].as_py()
            keys = np.asarray(batch.column(key).to_numpy(zero_copy_only=False))
            if first_key is None:
                first_key = keys[0].item()
            tail_key = keys[-1].item()
            if tail_key != last_key:
                last_vals = {c: None for c in columns}
            start = int(np.flatnonzero(keys != keys[-1])[-1] + 1) if (keys != keys[-1]).any() else 0
            for c in columns:
                valid = batch.column(c).slice(start).drop_null()
                if len(valid):
                    last_vals[c] = valid[len(valid) - 1].as_py()
            last_key = tail_key
        if part is not None:
            row = {PART: [part], "_first_key": [first_key], "_last_key": [last_key]}
            row.update({f"_v_{c}": [last_vals[c]] for c in columns})
            yield pa.RecordBatch.from_pydict(row, schema=summary_arrow)

    summary = ranged.mapInArrow(summarise, summary_schema)
    carry_schema = T.StructType(
        [T.StructField(PART, T.IntegerType()), T.StructField("_carry_key", key_type)]
        + [T.StructField(f"_c_{c}", ranged.schema[c].dataType) for c in columns]
    )

    def chain(table: pa.Table) -> pa.Table:
        """Carry into each range: the last values of the same key before it."""
        recs = sorted(table.to_pylist(), key=lambda r: r[PART])
        out = []
        key_prev, vals_prev = None, {c: None for c in columns}
        for rec in recs:
            out.append({PART: rec[PART], "_carry_key": key_prev,
                        **{f"_c_{c}": vals_prev[c] for c in columns}})
            continues = rec["_first_key"] == key_prev and rec["_first_key"] == rec["_last_key"]
            vals = {}
            for c in columns:
                v = rec[f"_v_{c}"]
                vals[c] = v if v is not None else (vals_prev[c] if continues else None)
            key_prev, vals_prev = rec["_last_key"], vals
        return pa.Table.from_pylist(out, schema=to_arrow_schema(carry_schema))

    carry = _single_group(summary, chain, carry_schema)
    joined = ranged.join(F.broadcast(carry), PART, "left")
    keep = [f.name for f in ranged.schema.fields]
    out_schema = T.StructType(
        [joined.schema[n] for n in keep]
        + [T.StructField(prefix + c, ranged.schema[c].dataType, True) for c in columns]
    )

    def fill(batches):
        state_key = None
        state_vals = None
        first = True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if first:
                state_key = batch.column("_carry_key")[0].as_py()
                state_vals = [batch.column(f"_c_{c}")[0].as_py() for c in columns]
                first = False
            keys_arr = batch.column(key)
            keys = np.asarray(keys_arr.to_numpy(zero_copy_only=False))
            continues = state_key is not None and keys[0].item() == state_key
            starts = _segment_starts(keys, continues)
            n = batch.num_rows
            out = [batch.column(name) for name in keep]
            new_state = []
            for i, c in enumerate(columns):
                col = batch.column(c)
                valid = np.asarray(col.is_valid().to_numpy(zero_copy_only=False))
                src = _fill_sources(valid, starts)
                carried = state_vals[i] if continues else None
                padded = pa.concat_arrays([col, pa.array([carried], type=col.type)])
                take = np.where(src == CARRIED, n, src)
                missing = take < 0
                taken = padded.take(pa.array(np.where(missing, 0, take)))
                out.append(pc.if_else(pa.array(missing), pa.nulls(n, type=col.type), taken))
                tail = int(take[-1])
                new_state.append(None if tail < 0 else padded[tail].as_py())
            state_key = keys[-1].item()
            state_vals = new_state
            yield pa.RecordBatch.from_arrays(out, names=out_schema.names)

    return joined.mapInArrow(fill, out_schema).drop(PART, POS)


def _single_group(summary: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Run ``fn`` over the whole (range-count sized) summary table at once."""
    return summary.groupBy(F.lit(0).alias("_g")).applyInArrow(
        lambda table: fn(table.drop([c for c in ("_g",) if c in table.column_names])), schema
    )


# ---------------------------------------------------------------------------
# exponentially weighted moving average


def _ewma_block(x: np.ndarray, alpha: float, prev: float | None) -> np.ndarray:
    """Closed form of the smoothing recurrence over one short run of one key."""
    beta = 1.0 - alpha
    r = np.arange(len(x), dtype=np.float64)
    decay = beta ** r
    if prev is None:
        w = alpha * beta ** (-r)
        w[0] = 1.0
        return decay * np.cumsum(x * w)
    return decay * (np.cumsum(alpha * x * beta ** (-r)) + beta * prev)


def _ewma_segments(x: np.ndarray, starts: np.ndarray, alpha: float, init: float | None) -> np.ndarray:
    """``s_i = alpha*x_i + (1-alpha)*s_{i-1}``, restarting at segment starts.

    A segment starts with ``s = x``; a leading segment that continues a
    carried value ``init`` starts from it instead. Each segment is evaluated
    in blocks short enough that ``(1-alpha)**-k`` stays far from overflow,
    and blocks never span two keys, so no cancellation mixes keys.
    """
    n = len(x)
    out = np.empty(n, dtype=np.float64)
    if n == 0:
        return out
    beta = 1.0 - alpha
    if beta <= 0.0:
        return x.astype(np.float64)
    block = n if beta >= 1.0 else max(1, int(300.0 / -math.log(beta)))
    bounds = list(np.flatnonzero(starts))
    if not bounds or bounds[0] != 0:
        bounds = [0] + bounds
    bounds.append(n)
    for a, b in zip(bounds[:-1], bounds[1:]):
        prev = init if (a == 0 and not starts[0]) else None
        for i in range(a, b, block):
            j = min(b, i + block)
            out[i:j] = _ewma_block(x[i:j].astype(np.float64), alpha, prev)
            prev = out[j - 1]
    return out


def with_ewma(df: DataFrame, key: str, order: list, value: str, alpha: float,
              name: str = "smoothed", num_partitions: int | None = None) -> DataFrame:
    """Exponentially smoothed ``value`` per key in ``order``.

    ``value`` must be non-null on every row. The first row of a key is its
    own value; each next row is ``alpha * x + (1 - alpha) * previous``.
    """
    if not 0.0 <= alpha <= 1.0:
        raise ValueError("alpha must lie in [0, 1]")
    ranged = range_sorted(df, _order_columns(key, order), num_partitions)
    beta = 1.0 - alpha
    key_type = ranged.schema[key].dataType
    summary_schema = T.StructType([
        T.StructField(PART, T.IntegerType()), T.StructField("_first_key", key_type),
        T.StructField("_last_key", key_type), T.StructField("_tail_len", T.LongType()),
        T.StructField("_tail_end", T.DoubleType()), T.StructField("_tail_x0", T.DoubleType()),
    ])
    summary_arrow = to_arrow_schema(summary_schema)

    def summarise(batches):
        """Per range: first/last key, and its trailing segment's length, first
        value and smoothed end computed without any carry from before."""
        part = first_key = last_key = None
        prev_key = prev_s = None
        tail_len, tail_end, tail_x0 = 0, None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = batch.column(PART)[0].as_py()
            keys = np.asarray(batch.column(key).to_numpy(zero_copy_only=False))
            x = np.asarray(batch.column(value).to_numpy(zero_copy_only=False), dtype=np.float64)
            continues = prev_key is not None and keys[0] == prev_key
            starts = _segment_starts(keys, continues)
            s = _ewma_segments(x, starts, alpha, prev_s if continues else None)
            if first_key is None:
                first_key = keys[0].item()
            seg_starts = np.flatnonzero(starts)
            if len(seg_starts):
                st = int(seg_starts[-1])
                tail_len, tail_x0 = len(keys) - st, float(x[st])
            else:
                tail_len += len(keys)
            prev_key, prev_s = keys[-1], float(s[-1])
            last_key, tail_end = keys[-1].item(), float(s[-1])
        if part is not None:
            yield pa.RecordBatch.from_pydict({
                PART: [part], "_first_key": [first_key], "_last_key": [last_key],
                "_tail_len": [tail_len], "_tail_end": [tail_end], "_tail_x0": [tail_x0],
            }, schema=summary_arrow)

    summary = ranged.mapInArrow(summarise, summary_schema)
    carry_schema = T.StructType([T.StructField(PART, T.IntegerType()),
                                 T.StructField("_carry_key", key_type),
                                 T.StructField("_carry", T.DoubleType())])

    def chain(table: pa.Table) -> pa.Table:
        """True smoothed value at the end of each range, passed to the next."""
        recs = sorted(table.to_pylist(), key=lambda r: r[PART])
        out = []
        key_prev = end_prev = None
        for rec in recs:
            out.append({PART: rec[PART], "_carry_key": key_prev, "_carry": end_prev})
            continues = key_prev is not None and end_prev is not None and rec["_first_key"] == key_prev
            if continues and rec["_first_key"] == rec["_last_key"]:
                # The range is one segment continuing the previous range:
                # its start differs from the carried-in value by a decaying term.
                # An infinite value stays infinite, however far back it lies.
                weight = max(beta ** rec["_tail_len"], sys.float_info.min)
                offset = end_prev if math.isinf(rec["_tail_x0"]) else end_prev - rec["_tail_x0"]
                end = rec["_tail_end"] + weight * offset if beta > 0 else rec["_tail_end"]
            else:
                end = rec["_tail_end"]
            key_prev, end_prev = rec["_last_key"], end
        return pa.Table.from_pylist(out, schema=to_arrow_schema(carry_schema))

    carry = _single_group(summary, chain, carry_schema)
    joined = ranged.join(F.broadcast(carry), PART, "left")
    keep = [f.name for f in ranged.schema.fields]
    out_schema = T.StructType([joined.schema[n] for n in keep] + [T.StructField(name, T.DoubleType(), True)])

    def smooth(batches):
        prev_key = prev_s = None
        first = True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if first:
                prev_key = batch.column("_carry_key")[0].as_py()
                prev_s = batch.column("_carry")[0].as_py()
                first = False
            keys = np.asarray(batch.column(key).to_numpy(zero_copy_only=False))
            x = np.asarray(batch.column(value).to_numpy(zero_copy_only=False), dtype=np.float64)
            continues = prev_key is not None and prev_s is not None and keys[0].item() == prev_key
            starts = _segment_starts(keys, continues)
            s = _ewma_segments(x, starts, alpha, prev_s if continues else None)
            prev_key, prev_s = keys[-1].item(), float(s[-1])
            out = [batch.column(n) for n in keep] + [pa.array(s, type=pa.float64())]
            yield pa.RecordBatch.from_arrays(out, names=out_schema.names)

    return joined.mapInArrow(smooth, out_schema).drop(PART, POS)
