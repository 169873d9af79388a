"""Quality filtering by weak supervision.

Simple rules look at each document and vote *good*, *bad* or abstain. No rule is trusted on its own and
no document must satisfy all of them: expectation-maximisation over the votes of the whole corpus estimates
how often each rule votes what in good and in bad documents, and each document gets the posterior
probability that it is good. Votes are counted by pattern in Spark, so the estimation works on a table with at most
3 ** (number of rules) rows whatever the size of the corpus.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.text import rows_apart, whole_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_distinct_words", "n_letters")
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION = bytes(range(0x80, 0xC0))
#: Everything that is no letter; characters beyond ASCII count as letters.
NO_LETTERS = CONTINUATION + bytes(b for b in range(0x80) if not chr(b).isalpha())
WINDOW = 5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words lying in a ``window``-word passage that occurs more than once in the text."""
    passages = list(zip(*(words[i:] for i in range(window))))
    if len(set(passages)) == len(passages):
        return 0
    seen: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at, passage in enumerate(passages):
        before = seen.setdefault(passage, at)
        if before != at:
            for start in (before, at):
                covered[start] += 1
                covered[min(start + window, len(words))] -= 1
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def measure_text(data: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text; words are runs of bytes other than ASCII white space."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.translate(None, CONTINUATION)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(joined) - len(joined.translate(None, CAPITALS)), len(set(words)),
            len(joined.translate(None, NO_LETTERS)))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """``measure_text`` of every text, as one struct."""
    rows = [measure_text(data) for data in text.to_pylist()]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns ``MEASURES``; a null text has no words, and columns of these names are replaced."""
    value = whole_text(F.col(f"row.`{text}`")).cast("binary")
    return rows_apart(df, *MEASURES).withColumn("measured", measures(value)).select("row.*", "measured.*")


@dataclass(frozen=True)
class Rule:
    """Votes bad (0) where ``bad`` holds, else good (1) where ``good`` holds, else abstains (null)."""

    name: str
    bad: str
    good: str = "FALSE"

    def vote(self) -> Column:
        return F.expr(f"CASE WHEN {self.bad} THEN 0 WHEN {self.good} THEN 1 END")


#: Each finds something in texts that pass the base check ``FAILS``, which the model is fitted on.
#: Most rules know one way of being bad and abstain otherwise, as passing one says little about the others.
RULES = (
    Rule("length", "n_words < 15", "n_words >= 50"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("letters", "10 * n_letters < 9 * word_chars"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repetition", "10 * n_repeat_words > n_words"),
    Rule("capitals", "10 * n_capitals > 3 * word_chars"),
    Rule("vocabulary", "n_words >= 20 AND 5 * n_distinct_words < n_words",
         "n_words BETWEEN 20 AND 2000 AND 5 * n_distinct_words > 2 * n_words"),
)
#: What a text must have in any case: a few words, and not more than a fifth of them in repeated passages.
FAILS = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and for each rule the probability of each vote (bad, good, abstain) by class."""

    rules: tuple[Rule, ...]
    good: float
    votes: np.ndarray  # rule, class (0 bad, 1 good), vote (0 bad, 1 good, 2 abstain)

    def posterior(self) -> Column:
        """Probability that a row with the measures is good, from its votes."""
        odds = F.lit(float(np.log(self.good) - np.log1p(-self.good)))
        for rule, by_class in zip(self.rules, self.votes):
            bad, good, none = (float(x) for x in np.log(by_class[1]) - np.log(by_class[0]))
            vote = rule.vote()
            odds = odds + F.when(vote == 0, bad).when(vote == 1, good).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_label_model(measured: DataFrame, rules: tuple[Rule, ...] = RULES, rounds: int = 200) -> LabelModel:
    """Estimate the rules' accuracies from the votes of all rows of ``measured`` that pass the base check.

    Starts from the belief that most votes are right, and that four in five documents are good; the
    same belief stays in as a weak prior (worth ten documents a rule), which also gives the result for an empty table.
    """
    names = [f"vote{i}" for i in range(len(rules))]
    patterns = measured.where(f"NOT ({FAILS})").select(*[F.coalesce(r.vote(), F.lit(2)).alias(n) for r, n in zip(rules, names)]) \
        .groupBy(*names).count().collect()
    votes = np.array([row[:-1] for row in patterns], int).reshape(-1, len(rules))
    count = np.array([row[-1] for row in patterns], float)
    belief = np.array([[0.3, 0.3, 0.4], [0.02, 0.5, 0.48]])
    good, table = 0.8, np.repeat(belief[None], len(rules), 0)
    for _ in range(rounds if len(count) else 0):
        log_odds = np.log(good / (1 - good)) + sum(
            np.log(table[i, 1, votes[:, i]] / table[i, 0, votes[:, i]]) for i in range(len(rules)))
        is_good = 1 / (1 + np.exp(-log_odds))
        weight = np.stack([count * (1 - is_good), count * is_good])
        before, good = good, (weight[1].sum() + 8) / (count.sum() + 10)
        for i, k, v in itertools.product(range(len(rules)), range(2), range(3)):
            table[i, k, v] = (weight[k][votes[:, i] == v].sum() + 10 * belief[k, v]) / (weight[k].sum() + 10)
        if abs(good - before) < 1e-9:
            break
    return LabelModel(rules, good, table)


def with_verdict(measured: DataFrame, model: LabelModel, least: float = 0.2) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of being good) and ``kept``.

    A document that passes the base check goes only if it is bad with a probability over 1 - ``least``.
    """
    failed = F.expr(FAILS)
    posterior = model.posterior()
    return measured.withColumns({"base_failed": failed, "quality": posterior, "kept": ~failed & (posterior >= least)})


def good_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` judged good, with their columns unchanged; the rules are fitted on ``df`` itself."""
    rows = rows_apart(df)
    measured = rows.withColumn("measured", measures(whole_text(F.col(f"row.`{text}`")).cast("binary")))
    flat = measured.select("row", "measured.*")
    return with_verdict(flat, fit_label_model(flat)).where("kept").select("row.*")
