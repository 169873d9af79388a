"""Toxicity scores from a learned lexicon that tolerates misspelling.

Words and word beginnings that toxic documents use far more often than others become the lexicon. It is kept as a trie and
searched with a Levenshtein automaton: a set of (trie node, edits so far) is one state, so a word is compared with all terms
at once and is given up as soon as no term is near. States are built when first needed.

A hit counts by its context: other hits in the same window of words raise it, and hits inside quotation marks are counted apart,
as the text may report an insult rather than utter it. A logistic regression over a few counts per document turns
them into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import rows_apart, whole_text
from verdant.session import checkpoint_root

BEGINNINGS = range(4, 13)
#: A term must occur in this share of toxic documents, which also bounds the lexicon at any corpus size.
LEAST_SHARE = 0.005
LEAST_DOCUMENTS = 3
LEAST_ODDS = 20.0
FUZZY_LETTERS = 5
WINDOW = 12
#: Labelled documents that the model is fitted on.
SAMPLE = 50_000
PUNCTUATION = ".,;:!?…*#$%&|()[]{}<>\"'“”„‟«»‘’"
QUOTES = frozenset("\"“”„‟«»")
CACHED_WORDS = 500_000


def words_of(text: str) -> list[str]:
    return [w.strip(PUNCTUATION) for w in text.lower().split()]


def strings_of(text: str) -> set[str]:
    """Every distinct word of a text, marked by a trailing space, and the beginnings of its words."""
    found = set()
    for word in set(words_of(text)):
        if word:
            found.add(word + " ")
            found.update(word[:n] for n in BEGINNINGS if n <= len(word))
    return found


class Automaton:
    """Finds the lexicon term nearest to a word: 2 for a term or beginning as spelled, 1 for one edit away, else 0.

    Terms ending in a space are whole words; those of ``FUZZY_LETTERS`` letters or more also match one edit away.
    """

    def __init__(self, terms):
        self.children: list[dict[str, int]] = [{}]
        self.whole: set[int] = set()
        self.fuzzy: set[int] = set()
        self.begins: set[int] = set()
        for term in terms:
            node, word = 0, term.rstrip(" ")
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if word == term:
                self.begins.add(node)
            else:
                self.whole.add(node)
                if len(word) >= FUZZY_LETTERS:
                    self.fuzzy.add(node)
        self.letters = {letter for node in self.children for letter in node}
        self.states = {self._closed({(0, 0)}): 0}
        self.members = list(self.states)
        self.following: list[dict[str, int]] = [{}]

    def _closed(self, state: set) -> frozenset:
        """With a letter of the term left out, where no edit was made yet."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        after = self._closed(after)
        if after not in self.states:
            self.states[after] = len(self.members)
            self.members.append(after)
            self.following.append({})
        return self.states[after]

    def match(self, word: str) -> int:
        state = 0
        for letter in word:
            key = letter if letter in self.letters else ""
            if key not in self.following[state]:
                self.following[state][key] = self._step(state, key)
            state = self.following[state][key]
            members = self.members[state]
            if not members:
                return 0
            if self.begins and any(not edits and node in self.begins for node, edits in members):
                return 2
        ends = self.members[state]
        if any(not edits and node in self.whole for node, edits in ends):
            return 2
        return int(any(node in self.fuzzy for node, edits in ends))


FEATURES = 6


def features(text: str, nearest) -> list[float]:
    """Counts that the regression weighs: hits as spelled, one edit away and quoted, the densest window and the density."""
    words = text.lower().split()
    hits = [(i, kind) for i, w in enumerate(words) if (kind := nearest[w])]
    if not hits:
        return [0.0] * FEATURES
    marks = np.cumsum([any(c in QUOTES for c in w) for w in words])
    counted, quoted, densest, first = Counter(), 0, 0, 0
    for last, (i, kind) in enumerate(hits):
        low, high = max(0, i - WINDOW), min(len(words), i + WINDOW + 1) - 1
        inside = marks[i] > (marks[low - 1] if low else 0) and marks[high] > (marks[i - 1] if i else 0)
        quoted += inside
        counted[kind] += not inside
        while i - hits[first][0] > WINDOW:
            first += 1
        densest = max(densest, last - first + 1)
    return [min(counted[2], 2), math.log1p(counted[2]), math.log1p(counted[1]), math.log1p(quoted), densest - 1.0,
            math.log1p(100 * len(hits) / len(words))]


class _Nearest(dict):
    """The automaton's answers by word as written, forgotten when there are too many."""

    def __init__(self, terms):
        super().__init__()
        self.automaton = Automaton(terms)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.automaton.match(word.strip(PUNCTUATION))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and the regression's weights with the constant last."""

    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = field(default=(0.0,) * FEATURES + (-3.0,))

    def over(self, finish, kind: T.DataType):
        """A function of a text column: ``finish`` of the features of each batch, as a column of type ``kind``."""
        terms = self.terms

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            nearest = _Nearest(terms)
            for texts in batches:
                yield finish(np.array([features(t, nearest) for t in texts.to_pylist()]).reshape(-1, FEATURES))

        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, kind)

    def measured(self, text: Column) -> Column:
        """The features of each text, as an array."""
        return self.over(lambda x: pa.array(x.tolist(), pa.list_(pa.float64())), T.ArrayType(T.DoubleType()))(text)

    def score(self, text: Column) -> Column:
        """Probability that each text is toxic."""
        weights = np.array(self.weights)
        return self.over(lambda x: pa.array(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))), T.DoubleType())(text)


def _string_counts(rows: DataFrame, only: frozenset | None = None) -> DataFrame:
    """In how many toxic and other documents of ``rows`` (``text``, ``toxic``) each string occurs."""

    def count(batches):
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = strings_of(text)
                counts[toxic].update(found if only is None else found & only)
        strings = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(strings, pa.string()), *[pa.array([c[s] for s in strings], pa.int64()) for c in counts]],
            names=["string", "other", "toxic"])

    return rows.select("text", "toxic").mapInArrow(count, "string string, other bigint, toxic bigint") \
        .groupBy("string").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def logistic_regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> tuple[float, ...]:
    """Weights and constant by Newton's method, with a small penalty that keeps separable data finite."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the regression from ``labelled``, whose features (a few numbers a row) are collected.

    Take the rows from ``labelled_texts``, which bounds their number. Rows without a label are left out. Without toxic rows the lexicon is empty and every score is low.
    """
    rows = labelled.where(F.col(toxic).isNotNull()).select(
        whole_text(text).alias("text"), (F.col(toxic) > 0).alias("toxic"))
    n_toxic, n_other = (x or 0 for x in rows.select(
        F.sum(F.col("toxic").cast("int")), F.sum((~F.col("toxic")).cast("int"))).first())
    if not n_toxic:
        return ToxicityModel()
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)
    frequent = _string_counts(rows.where("toxic")).where(F.col("toxic") >= least).select("string").collect()
    counts = _string_counts(rows, frozenset(r.string for r in frequent)).collect()
    odds = {r.string: (r.toxic + 0.5) / (n_toxic + 1) / ((r.other + 0.5) / (n_other + 1)) for r in counts}
    chosen: set[str] = set()
    for string in sorted((s for s, o in odds.items() if o >= LEAST_ODDS), key=lambda s: (len(s), s)):
        # A beginning already stands for all longer ones; whole words stay, to be found misspelled.
        if string.endswith(" ") or not any(string[:n] in chosen for n in BEGINNINGS if n < len(string)):
            chosen.add(string)
    model = ToxicityModel(tuple(sorted(chosen)))
    table = rows.select(model.measured(F.col("text")).alias("x"), "toxic").collect()
    weights = logistic_regression(np.array([r.x for r in table]), np.array([r.toxic for r in table], float))
    return ToxicityModel(model.terms, weights)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on); columns of these names are replaced.

    A null text is scored as an empty one.
    """
    rows = rows_apart(df, "score", "predicted")
    scored = rows.select("row", model.score(whole_text(F.col(f"row.`{text}`"))).alias("score"))
    return scored.select("row.*", "score", (F.col("score") >= least).cast("int").alias("predicted"))


def labelled_texts(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of about ``sample`` documents that ``labels`` covers (all of them, if there are no more).

    The rows are chosen by a hash of their id. That bounds the id list that is broadcast to the scan of the
    documents, so no text is shuffled; the chosen texts are kept in the shared checkpoint folder.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where("toxic IS NOT NULL")
    share = sample / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30)))
    return documents.join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id").select("text", "toxic").checkpoint()
