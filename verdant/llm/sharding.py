"""Uniform shuffle of a table into shards of exact size.

The table is first cut into blocks by a hash of each row. A random *communication matrix* then says
how many rows of each block go to each cell of each shard: its row sums are the block sizes, its column
sums the wanted cell sizes, and it has the distribution that a uniform permutation of all rows would give
(multivariate hypergeometric). Rows are permuted inside their block and dealt by the matrix, exchanged,
and permuted again inside their cell. Together that is one uniform permutation of the whole table with
shard sizes at most one apart, in two shuffles and without a global sort.

Only the block sizes reach the Spark driver, where the matrix is drawn; it has at most
``MAX_CELLS`` squared entries at any table size. Everything that touches rows is a DataFrame operation.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import place_in, rows_apart

ROWS_PER_CELL = 1_000_000
MAX_CELLS = 1024


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    Inverts the distribution on the 40 standard deviations around its mode, beyond which no mass
    is left in double precision; works for populations of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = 20 * math.sqrt(draws * (good / total) * (bad / total)) + 20
    k = np.arange(max(low, int(mode - spread)), min(high, int(mode + spread)) + 1, dtype=np.float64)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    log_mass = np.concatenate([[0.0], np.cumsum(step)])
    mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(k[np.searchsorted(mass, rng.random() * mass[-1], side="right").clip(0, len(k) - 1)])


def communication_matrix(block_sizes: list[int], cell_sizes: list[int], seed: int) -> list[list[int]]:
    """Random counts with the given row and column sums, as a uniform permutation would have them."""
    rng = np.random.default_rng(seed)
    left, matrix = list(cell_sizes), []
    for size in block_sizes:
        row, population = [], sum(left)
        for cell, free in enumerate(left):
            population -= free
            taken = hypergeometric(rng, free, population, size)
            size -= taken
            left[cell] = free - taken
            row.append(taken)
        matrix.append(row)
    return matrix


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` in ``parts`` whole numbers at most one apart, the larger ones first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def shard_rows(df: DataFrame, shards: int, by: list[str], seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``by`` names the columns that tell rows apart; rows equal in them are ordered by the other
    columns, and rows equal in all columns are interchangeable. Nulls count as values. Columns of
    ``df`` named ``shard`` or ``slot`` are replaced. An empty table gives an empty table. The same
    rows and seed always give the same result, so a lost task is recomputed alike.
    """
    spark = df.sparkSession
    rows = rows_apart(df, "shard", "slot")
    key = [F.col(f"row.`{c}`") for c in by]
    ties = [F.col(f"row.`{f.name}`") for f in rows.schema["row"].dataType if f.dataType.typeName() not in
            ("map", "variant", "array", "struct")]
    total = df.count()
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = min(max(2 * parallel, -(-total // ROWS_PER_CELL)), MAX_CELLS)
    per_shard = max(1, blocks // shards)

    block = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(blocks)).cast("int")
    sizes = dict(rows.groupBy(block.alias("block")).count().collect())
    cells = [n for shard in even_sizes(total, shards) for n in even_sizes(shard, per_shard)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], cells, seed)
    width = math.isqrt(len(cells)) + 1
    dealt = []
    for b, row in enumerate(matrix):
        ends = np.cumsum(row).tolist()
        dealt.append({"block": b, "ends": [ends[i:i + width] for i in range(0, len(ends), width)]})
    plan = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(dealt)), "array<struct<block:int,ends:array<array<bigint>>>>")))

    within = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), *key), *ties)
    sent = (
        rows.withColumn("block", block)
        .withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(plan), "block")
        .select("row", place_in(F.col("rank"), F.col("ends"), width).alias("cell"))
    )
    start = np.concatenate([[0], np.cumsum(cells)])
    offsets = [int(start[c] - start[c - c % per_shard]) for c in range(len(cells))]
    again = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed + 2), *key), *ties)
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("cell"))
    return sent.select(
        "row.*",
        F.floor(F.col("cell") / per_shard).cast("int").alias("shard"),
        (offset + F.row_number().over(again) - 1).alias("slot"),
    )
