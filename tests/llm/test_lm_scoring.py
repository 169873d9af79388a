import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm import lm_scoring
from verdant.llm.lm_scoring import learn_weights, score_texts

TRAINS = "doc_id % 4 != 1"


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_base_scores_match_direct_counts_and_the_model_beats_them(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5000)  # many blocks from a few texts
    rng = random.Random(8)
    phrases = [prose(rng, 6) for _ in range(40)]
    texts = [*odd_texts, *[" ".join(rng.choices(phrases, k=rng.randint(1, 9))) for _ in range(500)]]
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows(texts), SCHEMA), F.expr(TRAINS)).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in tokens(text))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (out[i].n_tokens, out[i].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert out[i].train_tokens == total and math.isclose(out[i].base_score, base, rel_tol=1e-9)
        assert math.isfinite(out[i].score) and out[i].score <= 0
    held = [r for i, r in out.items() if i % 4 == 1 and i >= len(odd_texts)]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_weights_follow_the_held_out_counts():
    high, low = 64 * lm_scoring.STEPS + 40, 64 * lm_scoring.STEPS
    weights = learn_weights(np.array([[3, high, low, 900], [3, -1, low, 100]]))
    assert weights[3, 0] > 0.85 and np.allclose(weights.sum(1), 1)


def test_odd_rows_and_tables_without_training_rows(spark, odd_documents):
    assert score_texts(odd_documents, F.expr(TRAINS)).count() == odd_documents.count()
    assert score_texts(odd_documents, F.lit(False)).where("score < 0 AND n_known = 0").count() == odd_documents.count()
    assert score_texts(spark.createDataFrame([], SCHEMA), F.expr(TRAINS)).count() == 0
