"""The training-data operators applied to the tables of one folder, with production parameters.

Each function takes ``(spark, root)``, reads whole tables and returns one row per document, piece or
conversation: ids, counts and digests rather than texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import (
    classifier,
    collocations,
    divergence,
    fingerprints,
    line_dedup,
    lm_scoring,
    packing,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
)
from verdant.llm.text import use_text_batches, whole_text
from verdant.session import checkpoint_root


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return use_text_batches(spark).read.parquet(f"{root}/documents.parquet")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled uniformly into 24 shards whose row counts are at most one apart.

    The ids, sizes and checksums are shuffled; texts stay where they are.
    """
    text = whole_text("text").cast("binary")
    index = _documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(index, 24, by=["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once lines found in three or more documents are kept only in the last."""
    documents = _documents(spark, root).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(whole_text("text"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, whether it fails the base check, and the rules' joint verdict."""
    checkpoint_root(spark)
    measured = quality.with_measures(_documents(spark, root).select("doc_id", "text")).drop("text").checkpoint()
    return quality.with_verdict(measured, quality.fit_label_model(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_documents(spark, root))
    return groups.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each tokenised piece of each document lies in training sequences of 1024 tokens."""
    documents = _documents(spark, root).select("doc_id", "text")
    cut = packing.token_pieces(documents, with_ids=False)
    return packing.pack(cut, by=["doc_id"], blocks=packing.blocks_for(documents, with_ids=False)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and of its edited copy, and their likeness."""
    return fingerprints.fingerprint_edits(_documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document; the fifth whose id has remainder 1 by its checksum teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return lm_scoring.score_texts(_documents(spark, root), ~held_out).select(
        "doc_id", (~F.col("trains")).alias("held_out"), F.col("n_tokens"), F.col("n_known"), F.col("train_tokens"),
        "base_score", "score")


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, of the spans they cover and of what they decode to."""
    return pieces.with_piece_digests(_documents(spark, root).select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; labels of the quarter whose id has remainder 2 by its checksum teach nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(toxicity.labelled_texts(documents, labels.where(~held_out)))
    return toxicity.with_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document; labels of the third whose id has remainder 1 by its checksum teach nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = classifier.fit_quality(classifier.labelled_texts(documents, labels.where(~held_out), "quality"))
    return classifier.with_quality_score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in vocabulary, and the terms that set each one apart."""
    return divergence.source_divergence(_documents(spark, root))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases that occur 100 times."""
    return collocations.collocations(_documents(spark, root))
