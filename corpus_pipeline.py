"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns what it keeps of ``docs``, in the columns of the ``documents`` table;
the last one returns packed token sequences. ``run`` writes each stage's result to the shared checkpoint folder as Parquet and reads
it again, so a lost executor never sends the job back further than the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import line_dedup, packing, quality, simhash, toxicity
from verdant.llm.text import use_text_batches
from verdant.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weakly supervised rules judge good."""
    use_text_batches(spark)
    return quality.good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the lexicon model, fitted on the labelled ones among them, does not find toxic."""
    labels = use_text_batches(spark).read.parquet(f"{root}/labels.parquet")
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels.select("doc_id", "toxic")))
    return toxicity.with_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that three or more share, but for the last one that has them."""
    use_text_batches(spark)
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    use_text_batches(spark)
    return simhash.one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 1024 tokens."""
    use_text_batches(spark)
    cut = packing.token_pieces(docs.select("doc_id", "text"))
    return packing.pack(cut, by=["doc_id"], blocks=packing.blocks_for(docs, with_ids=True))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
