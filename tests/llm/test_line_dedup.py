import random
from collections import defaultdict

from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm.line_dedup import drop_repeated_lines


def brute_force(texts):
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force_with_a_line_in_most_documents(spark, odd_texts):
    rng = random.Random(2)
    shared = [prose(rng, 8) for _ in range(30)]
    texts = ["\n".join(rng.choice([x, x.upper(), f" {x}\t", prose(rng, 6), "hi"])
                       for x in [shared[0], *rng.choices(shared, k=rng.randint(0, 12))]) for _ in range(400)]
    texts += odd_texts
    out = drop_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA).repartition(7)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in out} == brute_force(texts)


def test_odd_rows_keep_their_columns_and_nulls(spark, odd_documents):
    out = drop_repeated_lines(odd_documents)
    assert out.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
    assert out.count() == odd_documents.count() and out.where("text IS NULL").count() == 1
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
