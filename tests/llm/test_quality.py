import math
import os
import random

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tests.llm.conftest import SCHEMA
from verdant.llm import quality
from verdant.llm.quality import FAILS, RULES, fit_label_model, with_measures
from verdant.llm.queries import quality_verdicts


def test_repeated_words_match_a_direct_count():
    for text in ("a b c d e a b c d e", "a a a a a a", "a b c d e f", "x a b c d e y a b c d e f a b c d e f", ""):
        words = text.encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert quality.repeated_words(words) == len(covered)


def test_measures_of_a_small_text():
    assert quality.measure_text("Añ# b\n\n b \nb\n b ".encode())[:5] == (5, 7, 1, 1, 0)


def test_verdicts_agree_with_held_out_labels(spark):
    root = scale_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    pairs = quality_verdicts(spark, root).drop("quality").join(labels, "doc_id")
    table = {(r[0], r[1]): r[2] for r in pairs.groupBy("kept", "quality").count().collect()}
    good, bad = table.get((True, 1), 0), table.get((False, 0), 0)
    assert good / (good + table.get((False, 1), 0)) > 0.97
    assert bad / (bad + table.get((True, 0), 0)) > 0.7


def test_odd_rows_and_empty_table(spark, odd_documents):
    kept = quality.good_documents(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} >= {4, 5, 6}
    assert quality.good_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_rule_finds_something_that_the_base_check_lets_pass(spark):
    plain = dict(n_words=100, word_chars=500, n_symbols=0, n_dup_lines=0, n_repeat_words=0, n_lines=10, n_capitals=5,
                 n_distinct_words=80, n_letters=480)
    changes = {"length": {"n_words": 12, "word_chars": 60}, "symbols": {"n_symbols": 20}, "letters": {"n_letters": 300}, "word_length": {"word_chars": 1200},
               "lines": {"n_dup_lines": 5}, "repetition": {"n_repeat_words": 15}, "capitals": {"n_capitals": 400}, "vocabulary": {"n_distinct_words": 10}}
    rows = spark.createDataFrame([{"rule": rule, **plain, **change} for rule, change in changes.items()]).where(f"NOT ({FAILS})")
    for rule in RULES:
        assert rows.where((F.col("rule") == rule.name) & (rule.vote() == 0)).count() == 1, rule.name


def test_estimation_equals_a_row_by_row_one(spark):
    """Expectation-maximisation over every document on its own, as opposed to one table of vote patterns."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "x$", "##", "UPPER"], [9, 8, 7, 6, w, w, w], k=rng.randint(10, 80)))
             for w in (0, 0, 0, 4) for _ in range(60)]
    measured = with_measures(spark.createDataFrame([(t,) for t in texts], "text string")).where(f"NOT ({FAILS})")
    votes = [[2 if v is None else v for v in row] for row in measured.select(*[r.vote() for r in RULES]).collect()]
    good, table = 0.8, [[[0.3, 0.3, 0.4], [0.02, 0.5, 0.48]] for _ in RULES]
    prior = table[0]
    for _ in range(200):
        odds = [good / (1 - good) * math.prod(t[1][v] / t[0][v] for t, v in zip(table, row)) for row in votes]
        weight = [[1 / (1 + o) for o in odds], [o / (1 + o) for o in odds]]
        before, good = good, (sum(weight[1]) + 8) / (len(votes) + 10)
        table = [[[(sum(w for w, row in zip(weight[k], votes) if row[i] == v) + 10 * prior[k][v]) / (sum(weight[k]) + 10)
                   for v in range(3)] for k in range(2)] for i in range(len(RULES))]
        if abs(good - before) < 1e-9:
            break
    model = fit_label_model(measured)
    assert len(votes) > 100 and abs(model.good - good) < 1e-6 and abs(model.votes - table).max() < 1e-6
