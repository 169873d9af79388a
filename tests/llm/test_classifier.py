import random

import numpy as np

from tests.conftest import scale_dir
from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm.classifier import Leader, _Hashes, features, fit_quality, labelled_texts, with_quality_score
from verdant.llm.queries import quality_scores


def test_updates_match_the_textbook_rule():
    """One coordinate after another, as the follow-the-regularised-leader rule is usually written."""
    from verdant.llm.classifier import ALPHA, BETA, L1, L2

    rng, leader, z, n = np.random.default_rng(3), Leader(), {}, {}
    for _ in range(200):
        at, values, label = rng.choice(50, 6, replace=False), rng.random(6), int(rng.integers(2))
        leader.learn(at, values, label)

        def weight(i):
            a = z.get(i, 0.0)
            return 0.0 if abs(a) <= L1 else -(a - np.sign(a) * L1) / ((BETA + n.get(i, 0.0) ** 0.5) / ALPHA + L2)

        w = [weight(i) for i in at]
        p = 1 / (1 + np.exp(-sum(a * b for a, b in zip(w, values))))
        for i, a, x in zip(at, w, values):
            g, before = (p - label) * x, n.get(i, 0.0)
            z[i] = z.get(i, 0.0) + g - ((before + g * g) ** 0.5 - before ** 0.5) / ALPHA * a
            n[i] = before + g * g
    assert np.allclose([leader.z[i] for i in z], list(z.values())) and np.allclose([leader.n[i] for i in n], list(n.values()))


def test_features_tell_repetition_and_case_apart():
    hashes = _Hashes()
    found = {t: set(features(t, hashes)[0]) for t in ["one two three", "one one one", "ONE TWO THREE", ""]}
    assert found[""] == {0} and len({frozenset(v) for v in found.values()}) == 4


def test_scores_agree_with_held_out_labels(spark):
    root = scale_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    held = quality_scores(spark, root).where("held_out").join(labels, "doc_id")
    table = {(r[0], r[1]): r[2] for r in held.groupBy("predicted", "quality").count().collect()}
    assert table[1, 1] > 0.98 * (table[1, 1] + table.get((0, 1), 0))
    assert table[0, 0] > 0.9 * (table[0, 0] + table.get((1, 0), 0))


def test_odd_rows_and_missing_labels(spark, odd_documents):
    rng = random.Random(2)
    made = [(i, prose(rng, 40).upper() if i % 3 == 0 else prose(rng, 40), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, quality int")
    model = fit_quality(labelled_texts(docs, docs, "quality"))
    out = with_quality_score(spark.createDataFrame(rows([prose(rng, 20), prose(rng, 20).upper()]), SCHEMA), model)
    assert [r.predicted for r in out.orderBy("doc_id").collect()] == [1, 0]
    scored = with_quality_score(odd_documents, model)
    assert scored.count() == odd_documents.count() == scored.where("score BETWEEN 0 AND 1").count()
    assert scored.drop("score", "predicted").columns == odd_documents.columns
    unlabelled = spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, quality int")
    nothing = fit_quality(labelled_texts(unlabelled, unlabelled, "quality"))
    assert with_quality_score(odd_documents, nothing).where("score <> 0.5").count() == 0
    assert with_quality_score(spark.createDataFrame([], SCHEMA), model).count() == 0
