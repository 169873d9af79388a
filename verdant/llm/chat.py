"""Chat formatting as prefix trees.

Conversations that begin with the same turns share them: each turn's tokens are written once, depth first, and
every conversation lists the intervals of the tree that it attends to. Each new token carries its position id, counted
along its own conversation, and whether it is trained on (the text of assistant turns).

Conversations are ordered by the hashes of their turns, which is depth-first order, so an opening turn shared by a third of
them spreads over many ranges. A tree ends after ``TREE_TOKENS`` tokens or ``TREE_CONVERSATIONS`` conversations; the next one
writes the turns on its first path again.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts, these and those of other common
templates, get a backslash after their first character, and reading takes one away again.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.packing import byte_pair_encoding
from verdant.llm.text import whole_text

TREE_TOKENS = 1 << 16
TREE_CONVERSATIONS = 1 << 12
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
_REST = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>|/?SYS>>)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


TREES = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("conv_id", T.LongType()),
    T.StructField("start", T.LongType()),  # place of the first new token in its tree
    T.StructField("ids", T.ArrayType(T.IntegerType())),  # tokens that no earlier conversation of the tree wrote
    T.StructField("position_ids", T.ArrayType(T.IntegerType())),
    T.StructField("trained", T.ArrayType(T.BooleanType())),
    T.StructField("attends", T.ArrayType(T.StructType([  # intervals of the tree that make up the conversation
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def _grow(folder: str | None):
    """Trees from conversations in depth-first order."""

    def grow(batches):
        encoding = byte_pair_encoding(folder or os.environ["TOKENIZER_DIR"])
        encode = lambda text: encoding.encode_ordinary(text)
        tree, written, members = TaskContext.get().partitionId() << 32, 0, 0
        path: list[tuple] = []  # (turn, start, end) of each turn of the last conversation
        for batch in batches:
            out = []
            for conversation, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                if written >= TREE_TOKENS or members >= TREE_CONVERSATIONS:
                    tree, written, members, path = tree + 1, 0, 0, []
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                depth = sum(end - start for _, start, end in path)
                start, ids, trained = written, [], []
                for role, text in turns[shared:]:
                    head, body, tail = (encode(x) for x in (f"{TURN}{escape(role)}{TEXT}", escape(text), END))
                    ids += head + body + tail
                    trained += [False] * len(head) + [role == TRAINED_ROLE] * len(body) + [False] * len(tail)
                    path.append(((role, text), written, start + len(ids)))
                    written = start + len(ids)
                members += 1
                intervals: list[dict] = []
                for _, a, b in path:
                    if intervals and intervals[-1]["end"] == a:
                        intervals[-1]["end"] = b
                    else:
                        intervals.append({"start": a, "end": b})
                out.append((tree, conversation, start, ids, range(depth, depth + len(ids)), trained, intervals))
            columns = list(zip(*out)) or [()] * len(TREES)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.bool_()),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=TREES.names)

    return grow


def conversation_trees(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), see ``TREES``.

    Turns follow each other by ``turn``, nulls first, and rows with equal numbers by role and text; null roles and texts are
    empty. Rows without ``conv_id`` form one conversation. ``folder`` holds the vocabulary (default: ``TOKENIZER_DIR``).
    """
    turn = F.struct("turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        conversations.withColumn("path", path)
        .repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns").mapInArrow(_grow(folder), TREES)
    )


_TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turns", _TURNS), T.StructField("trained_text", T.StringType()),
    T.StructField("formatted_chars", T.LongType())])


def read_conversations(trees: DataFrame, folder: str | None = None) -> DataFrame:
    """The conversations in ``trees``: their turns, all text that is trained on, and the length as formatted."""
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

    def read(table: pa.Table) -> pa.Table:
        encoding = byte_pair_encoding(folder or os.environ["TOKENIZER_DIR"])
        rows = table.to_pylist()
        size = max(r["start"] + len(r["ids"]) for r in rows)
        ids, trained = np.zeros(size, np.int64), np.zeros(size, bool)
        for r in rows:
            ids[r["start"]:r["start"] + len(r["ids"])] = r["ids"]
            trained[r["start"]:r["start"] + len(r["ids"])] = r["trained"]
        out = []
        for r in rows:
            places = np.concatenate([np.arange(i["start"], i["end"]) for i in r["attends"]])
            text = encoding.decode_bytes(ids[places].tolist()).decode()
            mask = trained[places]
            runs = np.split(places, np.flatnonzero(np.diff(mask)) + 1)
            learned = "".join(unescape(encoding.decode_bytes(ids[run].tolist()).decode()) for run in runs if trained[run[0]])
            turns = [{"role": unescape(a), "text": unescape(b)} for a, b in turn.findall(text)]
            out.append((r["conv_id"], turns, learned, len(text)))
        types = [pa.int64(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=CONVERSATIONS.names)

    return trees.groupBy("tree_id").applyInArrow(read, CONVERSATIONS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations of ``turns``, read them back, and return counts and digests of what was read."""
    read = read_conversations(conversation_trees(turns))
    line_feed = F.lit("\n")
    spelled = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], line_feed, t["text"], line_feed)), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars")
