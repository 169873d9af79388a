import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import collocations as C

PIECE, WORD = re.compile("[.,;:!?\x0A-\x0D]"), re.compile("[^\x20\x09]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, word string, id string"


def expected(rows, least, top):
    """The same result from all counts of all phrases at once."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in PIECE.split((text or "").translate(LOWER)):
            words = WORD.findall(piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    pieces = ["New York City", "new york", "in the end", "The\tend", "é ü", "a a a a a a", "of", "one, two", "x\x0by", "\x00 \x1c", "*** !"]
    rows = [(" ".join(rng.choices(pieces, k=rng.randint(0, 12))), rng.choice(["en", "de", None]), "clash", None) for _ in range(500)]
    return [*rows, (None, "en", None, None), ("", None, None, None), ("only one", "fr", None, None)]


@pytest.mark.parametrize("settings", [{}, {"BLOCK_WORDS": 50, "RANGE_PHRASES": 40, "HELD_PHRASES": 30}])
def test_equals_a_full_count(spark, monkeypatch, texts, settings):
    for name, value in settings.items():
        monkeypatch.setattr(C, name, value)
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    for least, top in ((20, 2000), (3, 9)):
        assert sorted(map(tuple, C.collocations(docs, least, top).collect())) == sorted(expected(texts, least, top))


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for size in range(2, 6):
        ids = rng.integers(1, 1 << 64, 3000, dtype=np.uint64)
        at = rng.integers(0, 2990, 5000)
        rows = C.packed(ids, at, size)
        assert (C.restored(C.permuted(rows)) == np.stack([ids[at + i] for i in range(size)])).all()
        keys, counts = C.counted(C.permuted(rows))
        assert counts.sum() == len(at) and len(counts) == len(set(map(tuple, rows.T)))
        for part in range(4):
            inside = keys[0] >> np.uint64(62) == part
            back = C.from_filter(C.to_filter(keys[:, inside], counts[inside] * 1000, 2), part, 2)
            assert (back[0] == keys[:, inside]).all() and (back[1] == counts[inside] * 1000).all()


def test_phrases_that_share_their_first_number_stay_apart():
    rows = np.array([[7, 7, 7, 7], [1, 2, 1, 2]], np.uint64)
    keys, counts = C.counted(rows)
    assert keys.T.tolist() == [[7, 1], [7, 2]] and counts.tolist() == [2, 2]


def test_words_that_share_a_number_are_hashed_anew(spark, monkeypatch, texts):
    """The first seed gives made-up numbers of four bits, so that words collide."""
    rows = spark.createDataFrame(texts, SCHEMA).na.fill("").select("lang", "text")
    blocks, seeds = C._blocks, []

    def narrow(rows, seed):
        seeds.append(seed)
        found = blocks(rows, seed)
        short = F.udf(lambda n: (np.frombuffer(n, np.uint64) % 16).tobytes(), "binary")
        return found.withColumn("numbers", short("numbers")).select(found.columns) if seed == 0 else found

    monkeypatch.setattr(C, "_blocks", narrow)
    _, words = C._counted_words(rows)
    assert seeds == [0, 1] and words.count() == words.select("lang", "word").distinct().count() > 16


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
