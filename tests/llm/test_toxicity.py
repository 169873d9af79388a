import itertools
import random

from tests.conftest import scale_dir
from tests.llm.conftest import SCHEMA, prose, rows
from verdant.llm.queries import toxicity_scores
from verdant.llm.toxicity import Automaton, _Nearest, features, fit_toxicity, with_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_matches_the_edit_distance():
    terms = ["abcab", "bbbcca", "aac"]
    automaton = Automaton([t + " " for t in terms])
    for n in range(8):
        for word in map("".join, itertools.product("abc", repeat=n)):
            near = min(distance(word, t) for t in terms)
            fuzzy = any(distance(word, t) <= 1 for t in terms if len(t) >= 5)
            assert automaton.match(word) == (2 if near == 0 else int(fuzzy)), word
    assert Automaton(["abc"]).match("abcxyz") == 2 and Automaton(["abc"]).match("abxyz") == 0


def test_quoted_hits_are_counted_apart():
    nearest = _Nearest(["badword "])
    said, uttered = features('they wrote "you badword !" to him', nearest), features("you are a badword", nearest)
    assert said[0] == 0 and said[3] > 0 and uttered[0] == 1 and uttered[3] == 0


def test_scores_agree_with_held_out_labels(spark):
    root = scale_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id")
    table = {(r[0], r[1]): r[2] for r in held.groupBy("predicted", "toxic").count().collect()}
    assert table[1, 1] / (table[1, 1] + table.get((0, 1), 0)) > 0.9
    assert table[1, 1] / (table[1, 1] + table.get((1, 0), 0)) > 0.9


def test_odd_rows_and_missing_labels(spark, odd_documents):
    rng = random.Random(1)
    made = [(i, prose(rng, 30) + (" zzgrubby" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    model = fit_toxicity(spark.createDataFrame(made, "doc_id bigint, text string, toxic int"))
    texts = ["a zzgrubby b", "a zzgruby b", prose(rng, 9)]
    out = with_toxicity(spark.createDataFrame(rows(texts), SCHEMA), model).orderBy("doc_id").collect()
    assert [r.predicted for r in out] == [1, out[1].predicted, 0] and out[0].score >= out[1].score >= out[2].score
    scored = with_toxicity(odd_documents, model)
    assert scored.count() == odd_documents.count() and scored.where("score BETWEEN 0 AND 1").count() == scored.count()
    nothing = fit_toxicity(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, toxic int"))
    assert with_toxicity(odd_documents, nothing).where("predicted = 1").count() == 0
    assert with_toxicity(spark.createDataFrame([], SCHEMA), model).count() == 0
