import random
import re
from collections import Counter, defaultdict

from verdant.llm import divergence
from verdant.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, source string, term string, share int"


def expected(rows, least, top=50):
    """The same result from all counts of all terms at once."""
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(names):
            count = sum((counts[lang, s] for s in names), Counter())
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (n + 5 * len(kept)) for t in kept}

        names = [s for la, s in groups if la == lang]
        own, usual = shares([source]), shares(names)
        others = {s: shares([s]) for s in names if s != source}
        pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, other in others.items())
        terms = sorted((usual[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t])
        for part, ranked in (("pair", pairs), ("term", terms[:top])):
            found |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


def test_equals_a_full_count(spark, monkeypatch):
    rng = random.Random(4)
    words = ["a", "Bé", "bé", "to", "tomorrow", "tomorrowland", "straße", "x" * 80, "x" * 79 + "y", "日本", "it's", "a1b"]
    rows = [(" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 9))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "é", None]), "clash", 1) for _ in range(400)]
    rows += [(None, "en", "empty", None, None), ("rare", "fr", "alone", None, None), ("rare", "xx", "s1", None, None), ("", "xx", "s2", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least in (1, 20):
        got = source_divergence(docs, least=least).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, least)
    monkeypatch.setattr(divergence, "CELLS", 7)  # Many small blocks of terms.
    assert set(map(tuple, source_divergence(docs, least=20, top=2).collect())) == expected(rows, 20, 2)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
