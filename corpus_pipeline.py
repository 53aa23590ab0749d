"""Training-text pipeline: from raw documents to token ids.

Each stage takes the documents its predecessor kept, written as Parquet in between, and
all but the last return them with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, pii, quality_classifier, simhash, tokens
from tessera.llm.common import stored
from tessera.llm.jobs import PIECE_MODEL
from tessera.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. A null text is judged like an empty one."""
    return quality_classifier.good_documents(docs, quality_classifier.train_classifier(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a test item of the benchmark. Those without an id are known by their text."""
    key = F.coalesce(F.concat(F.lit("id "), docs["doc_id"].cast("string")), F.concat(F.lit("text "), F.sha2(docs["text"], 256)))
    leaks = decontamination.contaminated(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, key == leaks["leaked"], "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    hidden = pii.redacted(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents with the SentencePiece model in the folder named by ``TOKENIZER_DIR``.
    A null text has no ids, like an empty one."""
    return tokens.encode(docs, tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
