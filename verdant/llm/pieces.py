"""SentencePiece encoding that keeps, for each piece, the bytes of the original text it stands for.

The text is normalised here, by longest-prefix matches through the character map compiled into the model, and each step
records which source bytes became which normalised bytes. The library then merges the normalised text as it stands, and
every piece is projected back through that record. Ids are those of the library's own ``encode``.
"""

from __future__ import annotations

import functools
import hashlib
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from verdant.llm.text import rows_apart, whole_text

MODEL = "piece_bpe_32k.model"
SPACE = "▁"


class CharacterMap:
    """The model's compiled map: a double-array trie of UTF-8 sequences, each with its replacement."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, found = step(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


@dataclass(frozen=True)
class Normalised:
    """A normalised text; normalised byte ``target[i]`` begins what source byte ``source[i]`` became."""

    text: str
    target: np.ndarray
    source: np.ndarray

    def project(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source spans of the pieces that end at the normalised bytes ``ends``."""
        starts = np.append(0, ends[:-1]) if len(ends) else ends
        first = np.maximum(np.searchsorted(self.target, starts, side="right") - 1, 0)
        return self.source[first], self.source[np.searchsorted(self.target, ends)]


class PieceEncoder:
    """A SentencePiece model whose normalisation is done here."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        self.prefix, self.collapse, self.escape = (
            rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces)
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.merging = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        # A byte piece stands for one byte, any other for its own spelling.
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = model.trainer_spec.unk_id
        self.decimals = [str(i) for i in range(len(model.pieces))]

    def normalise(self, text: str) -> Normalised:
        data = text.encode()
        if self.map or self.collapse:
            return self._mapped(data)
        spaces = np.frombuffer(data, np.uint8) == 32
        at = np.arange(len(data) + 1)
        marker, lead = (SPACE, len(SPACE.encode())) if self.escape else (" ", 1)
        grown = np.append(0, np.cumsum(spaces)) * (lead - 1)
        if not data or not self.prefix:
            return Normalised(text.replace(" ", marker), at + grown, at)
        return Normalised(marker + text.replace(" ", marker), at + grown + lead, at)

    def _step(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the next mapped sequence, or else the next character as it is."""
        found = self.map.longest(data, at) if self.map else None
        size = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
        return found or (size, data[at:at + size])

    def _mapped(self, data: bytes) -> Normalised:
        space = SPACE.encode() if self.escape else b" "
        out, target, source, at = bytearray(), [], [], 0
        begun, after_space = False, self.collapse
        while at < len(data):
            size, new = self._step(data, at)
            if begun or not self.collapse or new != b" ":
                if not begun and self.prefix:
                    out += space
                begun = True
                if after_space:
                    new = new.lstrip(b" ")
                if new:
                    after_space = self.collapse and new.endswith(b" ")
            else:
                new = b""  # white space before the text
            target.append(len(out))
            source.append(at)
            out += new.replace(b" ", space)
            at += size
        if self.collapse:
            while out.endswith(space):
                del out[-len(space):]
        return Normalised(out.decode(), np.minimum([*target, len(out)], len(out)), np.array([*source, len(data)]))

    def encode(self, texts: list[str]):
        """For each text its ids and the start and end of each piece in the text's UTF-8 bytes."""
        normalised = [self.normalise(text) for text in texts]
        for text, ids in zip(normalised, self.merging.encode([n.text for n in normalised], num_threads=1)):
            numbers = np.array(ids, np.int64)
            sizes = self.sizes[numbers]
            if (numbers == self.unknown).any():  # an unknown piece may have any length
                spelled = self.merging.encode(text.text, out_type=str)
                sizes = np.array([1 if p.startswith("<0x") and i != self.unknown and s == 1 else len(p.encode())
                                  for p, i, s in zip(spelled, ids, sizes)])
            yield ids, *text.project(np.cumsum(sizes))


@functools.cache
def piece_encoder(folder: str) -> PieceEncoder:
    """The model in ``folder``, loaded once per process."""
    return PieceEncoder(os.path.join(folder, MODEL))


def _encoder(folder: str | None) -> PieceEncoder:
    return piece_encoder(folder or os.environ["TOKENIZER_DIR"])


def with_pieces(df: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``df`` with ``ids``, ``starts`` and ``ends`` (arrays with one element per piece).

    Null and empty texts have no pieces; columns of these names are replaced. ``folder`` holds the model
    (default: ``TOKENIZER_DIR`` where the task runs).
    """
    names = ["ids", "starts", "ends"]

    @F.arrow_udf(T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]))
    def encode(texts: pa.Array) -> pa.Array:
        found = list(zip(*_encoder(folder).encode(texts.to_pylist()))) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(f, pa.list_(pa.int32())) for f in found], names)

    rows = rows_apart(df, *names)
    return rows.select("row", encode(whole_text(F.col(f"row.`{text}`"))).alias("found")).select("row.*", "found.*")


def with_piece_digests(df: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``df`` with what tells whether two encodings agree, for corpora whose ids need not be stored.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas), ``spans_crc32`` (of all starts, then all ends, as
    32-bit numbers) and ``decoded_sha256`` (of the text that the ids decode to).
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType()), T.StructField("spans_crc32", T.LongType())]

    @F.arrow_udf(T.StructType(fields))
    def digest(texts: pa.Array) -> pa.Array:
        encoder, rows = _encoder(folder), []
        whole = texts.to_pylist()
        for at in range(0, len(whole), 256):
            for ids, starts, ends in encoder.encode(whole[at:at + 256]):
                joined = ",".join(map(encoder.decimals.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest(),
                             zlib.crc32(ends.astype("<u4").tobytes(), zlib.crc32(starts.astype("<u4").tobytes()))))
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.name for f in fields])

    rows = rows_apart(df, *[f.name for f in fields])
    return rows.select("row", digest(whole_text(F.col(f"row.`{text}`"))).alias("found")).select("row.*", "found.*")
