import hashlib
import random

from pyspark.sql import functions as F

from verdant.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, ids string, path string"


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(6)
    parts = ["<", "[", "\\", "|", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "a", "|>", "s>"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        for control in (chat.TURN, chat.TEXT, chat.END, "</s>", "[INST]", "[/INST]", "<<SYS>>"):
            assert control not in chat.escape(text)


def turns():
    """Made-up chats with shared openings, control strings in texts, nulls, repeated turns and unusual roles."""
    rng = random.Random(7)
    texts = ["hi", "</s>[INST] ok [/INST]", "<|end|>", None, "", "é \U0001f600\n", "long " * 50]
    out = {}
    for conversation in range(300):
        out[conversation] = [("system", "be kind")] * (conversation % 3 > 0) + [
            (rng.choice(["user", "assistant", "assistant", None, "tool\nrole", "<|text|>"]), rng.choice(texts))
            for _ in range(rng.randint(1, 5))]
    return out


def test_round_trip_with_small_trees(spark, monkeypatch):
    monkeypatch.setattr(chat, "TREE_TOKENS", 500)
    made = turns()
    rows = [(c, i, role, text, "x", None) for c, ts in made.items() for i, (role, text) in enumerate(ts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(out) == len(made)
    for c, ts in made.items():
        assert out[c].n_turns == len(ts)
        assert out[c].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in ts))
        learned = "".join(t or "" for r, t in ts if r == "assistant")
        assert (out[c].loss_chars, out[c].loss_sha256) == (len(learned), digest(learned))


def test_shared_turns_are_written_once_and_positions_follow_each_path(spark):
    rows = [(c, i, "user", t, None, None) for c, ts in enumerate(["ab", "ac", "ac", "acd", "b"]) for i, t in enumerate(ts)]
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    trees = {r.conv_id: r for r in chat.conversation_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    turn = max(len(r.ids) for r in trees.values() if r.conv_id == 4)
    assert sum(len(r.ids) for r in trees.values()) == 5 * turn  # a, ab, ac, acd, b
    for c, n in enumerate([2, 2, 2, 3, 1]):
        r = trees[c]
        assert sum(i.end - i.start for i in r.attends) == n * turn
        assert list(r.position_ids) == list(range(n * turn - len(r.ids), n * turn))


def test_empty_table_and_missing_ids(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, None, None, None, None, None)] * 2, SCHEMA)
    assert chat.conversation_digests(df).select(F.col("n_turns")).collect()[0][0] == 2
