"""Whole jobs over a folder of tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, chat, decontamination, html_text, language, pii, quality_classifier, quality_rules, search,
                         sharding, simhash, tokens, warc)
from tessera.runtime import fresh_path, ship_package
from tessera.sources import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards (two regions of three racks of four), and say where each
    would be after a region with one more shard is added."""
    tree = sharding.even_tree(2, 3, 4)
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), tree, tree.with_region((1.0,)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints up to three bits apart."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items of the benchmark, with the items found."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the strict matches, and all spans."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    return language.languages(docs, language.train_language_model(docs))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they are based on."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.quality_rules(docs, quality_rules.train_rules(docs, read_table(spark, data_dir, "labels")))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text. The model file
    defaults to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return tokens.encode(read_table(spark, data_dir, "documents"), tokens.read_model(path))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality_classifier.quality_scores(docs, quality_classifier.train_classifier(docs, read_table(spark, data_dir, "labels")))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model share the bytes of every document. Their files,
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, lie in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_TOKENIZER), "rb") as file:
        byte_level = file.read()
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), byte_level, tokens.read_model(os.path.join(folder, PIECE_MODEL)))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each test item of the benchmark best."""
    return search.ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)


def archive_pages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write all pages as web archives under ``out_path``, equal pages once, and list what the archives hold: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, the page they refer to. A damaged record is an error."""
    pages = read_table(spark, data_dir, "pages")
    path = out_path or fresh_path(spark, "archives")
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path, suffix=".txt", payloads=False)
    kind = pages.schema["page_id"].dataType
    sound = F.when(F.col("fault").isNotNull(), F.raise_error(F.concat(F.lit("damaged archive "), "archive", F.lit(": "), "fault"))).otherwise(F.col("type"))
    return found.select(warc.page_key("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", sound.alias("record_type"),
                        warc.page_key("refers_to").cast(kind).alias("refers_to"))


def conversation_digests(turns: DataFrame, template: chat.Template = chat.INSTRUCTIONS) -> DataFrame:
    """Format conversations and read them back, to compare with the turns they came from.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each followed by
    a newline), ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, ``formatted_chars`` and
    ``fault``, the first step out of order."""
    ship_package(turns.sparkSession)

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digests(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for parts, learned in zip(texts, losses):
            whole = "".join(parts)
            found = chat.read_back(whole, template)
            loss = "".join(chat.unescape(part, template) for part, counts in zip(parts, learned) if counts)
            rows.append((len(found), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in found).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(whole)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat.format_conversations(turns, template)
    return formatted.select("conv_id", "fault", digests("segments.text", "segments.loss").alias("out")).select("conv_id", "out.*", "fault")
