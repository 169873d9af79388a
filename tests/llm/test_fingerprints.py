import hashlib
import random

import numpy as np

from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm.fingerprints import as_text, fingerprint_edits, likeness, order_minhash


def test_fingerprints_follow_order_and_edits():
    rng = random.Random(9)
    words = prose(rng, 400).split()
    own = order_minhash(" ".join(words).encode())
    few = order_minhash(" ".join(["new", *words[1:]]).encode())
    blocks = [words[i:i + 40] for i in range(0, 400, 40)]
    moved = order_minhash(" ".join(w for b in reversed(blocks) for w in b).encode())
    other = order_minhash(prose(rng, 400).encode())
    assert likeness(own, few) > 0.9 > 0.8 > likeness(own, moved) > likeness(own, other)
    assert likeness(own, own) == 1.0


def test_one_word_less_leaves_most_sketches_at_every_length():
    rng = random.Random(3)
    for n in (16, 31, 32, 33, 64, 200):
        near = []
        for _ in range(20):
            words = prose(rng, n).split()
            at = rng.randrange(n)
            near.append(likeness(order_minhash(" ".join(words).encode()), order_minhash(" ".join(words[:at] + words[at + 1:]).encode())))
        assert np.mean(near) > 0.5, n


def test_every_document_meets_the_next_one(spark, odd_texts):
    rng = random.Random(1)
    texts = [*odd_texts, *[prose(rng, rng.randint(1, 90)) for _ in range(200)]]
    out = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(rows(texts), SCHEMA).repartition(5)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        following = texts[i - 1] or ""
        cut = len(text) // 3
        changed = (text[:len(text) - cut] + following[:cut]).encode()
        own = order_minhash(text.encode())
        assert (out[i].n_chars, out[i].edited_sha256) == (len(text), hashlib.sha256(changed).hexdigest())
        assert (out[i].fingerprint, out[i].edited_fingerprint) == (as_text(own), as_text(order_minhash(changed)))
        assert out[i].near_next == likeness(own, order_minhash(following.encode()))
    long = [r for r in out.values() if r.n_chars > 100]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.9


def test_odd_rows_and_empty_table(spark, odd_documents):
    assert fingerprint_edits(odd_documents).count() == odd_documents.count()
    assert fingerprint_edits(odd_documents.limit(1)).collect()[0].near_next == 1.0
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0
