import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA
from verdant.llm.packing import SumOfSquares, cuts, pack, token_pieces


def test_only_long_documents_are_cut():
    assert [np.diff(cuts(n, 10)).tolist() for n in (1, 10, 11, 25, 30)] == [[1], [10], [1, 10], [5, 10, 10], [10, 10, 10]]


def test_each_piece_goes_where_the_squares_are_fewest():
    rng = random.Random(1)
    bins, gaps = SumOfSquares(12), {}
    squares = lambda g: sum(n * n for n in np.bincount([x for x in g.values() if x], minlength=13).tolist())
    for _ in range(500):
        size = rng.randint(1, 12)
        options = [squares({**gaps, k: g - size}) for k, g in gaps.items() if g >= size]
        options.append(squares({**gaps, len(gaps): 12 - size}))
        sequence, offset = bins.place(size)
        assert offset == 12 - gaps.get(sequence, 12) and gaps.get(sequence, 12) >= size
        gaps[sequence] = gaps.get(sequence, 12) - size
        assert squares(gaps) == min(options)


def test_round_trip_of_odd_texts(spark, odd_documents, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack(token_pieces(odd_documents), by=["doc_id"], blocks=3)
    assert packed.columns[:-7] == [c for c in odd_documents.columns if c != "text"]
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in packed.collect():
        documents[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(odd_texts):
        ids = [x for p in sorted(documents[i]) for x in documents[i][p].ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA)), by=["doc_id"]).count() == 0


def test_columns_named_like_working_columns_stay(spark):
    rows = spark.createDataFrame([(1, 5, 0, "b", "s", "r")], "doc_id int, length int, start int, block string, size string, row string")
    assert pack(rows, by=["doc_id"]).select(rows.columns).collect() == rows.collect()


def test_few_tokens_are_wasted(spark):
    rng = random.Random(3)
    lengths = [min(1024, int(rng.lognormvariate(5.8, 0.9)) + 1) for _ in range(20000)]
    df = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, length bigint").selectExpr("*", "0 AS start")
    used = pack(df, by=["doc_id"]).select("sequence_id").distinct().count()
    assert used <= 1.002 * sum(lengths) / 1024 + 1
