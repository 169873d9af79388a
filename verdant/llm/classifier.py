"""Quality classifier over hashed word n-grams, trained online.

A text is read as words and runs of symbols. Each gives two tokens, itself and its shape (``XX``, ``Xx``, ``x``, ``9`` or the symbol),
and a word that repeats the one before it gives a mark instead of itself. Single tokens and neighbouring pairs are hashed into a fixed
number of buckets, so the model has one size whatever the corpus, and scoring a text is one sparse dot product.

The weights are learned by follow-the-regularised-leader updates. Labelled texts are dealt to shards that learn side by
side, and the shards' states are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import rows_apart, whole_text
from verdant.session import checkpoint_root

BUCKET_BITS = 18
#: Labelled texts that the model is fitted on, the shards they are dealt to, and how often each is seen.
SAMPLE = 20_000
SHARDS = 6
ROUNDS = 6
#: Step size, its offset, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.05, 0.05
CACHED_TOKENS = 300_000

TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEAT = np.uint64(0x5EED0000)
SHAPE_BITS = np.uint64(0xFFFF)


def shape_of(token: str) -> str:
    """``XX`` for capitals, ``Xx`` for a capital in front, ``x`` for other words, ``9`` for numbers; symbols stay (the first three)."""
    if token.isdigit():
        return "9"
    if not (token[0].isalnum() or token[0] == "_"):
        return token[:3]
    return "XX" if token.isupper() and len(token) > 1 else "Xx" if token[0].isupper() else "x"


class _Hashes(dict):
    """One number per token, forgotten when there are too many: 48 bits for the token itself, 15 for its shape and, last, whether it is a word."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        is_word = token[0].isalnum() or token[0] == "_"
        self[token] = found = (xxhash.xxh3_64_intdigest(token.lower()) & ~0xFFFF
                               | xxhash.xxh32_intdigest(shape_of(token)) & 0xFFFE | is_word)
        return found


def features(text: str, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their values: square roots of counts scaled to length 1, then the constant in bucket 0."""
    tokens = np.fromiter(map(hashes.__getitem__, TOKEN.findall(text)), np.uint64)
    words, shapes = tokens & ~SHAPE_BITS, tokens & SHAPE_BITS
    for back in (1, 2):  # The word before may be followed by a comma or full stop.
        again = (tokens[back:] >> np.uint64(16) == tokens[:-back] >> np.uint64(16)) & (tokens[back:] & np.uint64(1) > 0)
        words[back:][again] = REPEAT
    mixed = [words, shapes]
    mixed += [view[:-1] * np.uint64(0x9E3779B97F4A7C15) + view[1:] + np.uint64(1) for view in (words, shapes)]
    hashed = np.concatenate(mixed) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    buckets, counts = np.unique(hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
    return np.append(buckets.astype(np.int64), 0), np.append(np.sqrt(counts / max(counts.sum(), 1)), 1.0)


class Leader:
    """State of the follow-the-regularised-leader updates; weights follow from it."""

    def __init__(self, state: np.ndarray | None = None):
        self.z, self.n = np.zeros((2, 1 << BUCKET_BITS)) if state is None else np.array(state, np.float64)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        step = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        n = self.n[at]
        # A bucket can occur twice, as the constant shares one with ordinary tokens.
        np.add.at(self.z, at, step - (np.sqrt(n + step * step) - np.sqrt(n)) / ALPHA * w)
        np.add.at(self.n, at, step * step)


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, as 32-bit floats."""

    weights: bytes = bytes(4 << BUCKET_BITS)

    def score(self, text: Column) -> Column:
        """Probability that each text is of label 1."""
        stored = self.weights

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights, hashes = np.frombuffer(stored, np.float32), _Hashes()
            for texts in batches:
                dots = [weights[at] @ values for at, values in (features(t.as_py(), hashes) for t in texts)]
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(dots, float), -30, 30))))

        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, T.DoubleType())(text)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``sample`` documents that ``labels`` covers (all of them, if there are no more).

    The rows are chosen by a hash of ``doc_id``, which bounds the id list that is broadcast to the scan of the documents. The chosen
    texts are kept in the shared checkpoint folder. Rows without a label are left out.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where(F.col(label).isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = picked.select("doc_id", (F.col(label) > 0).cast("int").alias("label"))
    return documents.join(F.broadcast(chosen), "doc_id").select(whole_text("text").alias("text"), "label").checkpoint()


def fit_quality(labelled: DataFrame, rounds: int = ROUNDS, shards: int = SHARDS) -> QualityModel:
    """Learn from ``labelled`` (``text``, ``label``), whose number ``labelled_texts`` bounds.

    Only the shards' states, two numbers a bucket, pass through the driver. Without rows every score is one half.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, hashes, seen = Leader(), _Hashes(), []
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                at, values = features(text.as_py(), hashes)
                seen.append((at.astype(np.int32), values.astype(np.float32), label))
        for _ in range(rounds):
            for example in seen:
                leader.learn(*example)
        if seen:
            state = np.stack([leader.z, leader.n]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary())], names=["state"])

    dealt = labelled.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"))
    # Sorted by another hash, so that a run again after a lost executor learns in the same order.
    dealt = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.xxhash64("text", F.lit(1)))
    states = dealt.mapInArrow(learn, "state binary").collect()
    if not states:
        return QualityModel()
    common = np.mean([np.frombuffer(s.state, np.float32).reshape(2, -1) for s in states], axis=0, dtype=np.float64)
    return QualityModel(Leader(common).weights().astype(np.float32).tobytes())


def with_quality_score(df: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on); columns of these names are replaced.

    A null text is scored as an empty one.
    """
    rows = rows_apart(df, "score", "predicted")
    scored = rows.select("row", model.score(whole_text(F.col(f"row.`{text}`"))).alias("score"))
    return scored.select("row.*", "score", (F.col("score") >= least).cast("int").alias("predicted"))
