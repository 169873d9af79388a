import hashlib
import os
import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tests.llm.conftest import SCHEMA
from verdant.llm.pieces import MODEL, PieceEncoder, with_piece_digests, with_pieces

#: Odd characters: wide and combining forms, a ligature, rare spaces, control characters and the space marker itself.
LETTERS = list("ab c  d,1\n\t") + ["é", "é", "ﬁ", "Ａ", "㍿", " ", "　", "▁", "\U0001f600", "<s>", "\x01"]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def compare(path, texts):
    encoder, library = PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
        assert ids == library.encode(text), text
        size = len(text.encode())
        assert len(starts) == len(ends) == len(ids)
        assert all(0 <= a <= b <= size for a, b in zip(starts, ends))
        assert all(a <= b for a, b in zip(starts, starts[1:]))
        yield text, ids, starts, ends, library


def made_up_texts():
    rng = random.Random(3)
    return ["", " ", *["".join(rng.choices(LETTERS, k=rng.randint(1, 30))) for _ in range(2000)]]


def test_ids_match_the_library_and_spans_spell_the_pieces():
    for text, ids, starts, ends, library in compare(model_path(), made_up_texts()):
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data
        for i, a, b in zip(ids, starts, ends):
            piece = library.id_to_piece(i)
            if not library.is_byte(i):
                assert piece.replace("▁", " ").strip() in (data[a:b].decode().strip(), "") or "▁" in text


def test_a_model_with_a_character_map(tmp_path):
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    rules, model = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(normaliser.serialized_model_proto())
    with open(model_path(), "rb") as file:
        model.ParseFromString(file.read())
    for collapse in (False, True):
        model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = collapse
        path = tmp_path / f"mapped{collapse}.model"
        path.write_bytes(model.SerializeToString())
        assert len(list(compare(str(path), made_up_texts()))) == 2002


def test_odd_rows_and_empty_table(spark, odd_documents, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    digests = {r.doc_id: r for r in with_piece_digests(odd_documents).collect()}
    arrays = {r.doc_id: r for r in with_pieces(odd_documents).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "")
        assert arrays[i].ids == ids and digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert with_pieces(spark.createDataFrame([], SCHEMA)).count() == 0
