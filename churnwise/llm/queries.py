"""The operators over the tables of one folder, with production settings.

Each function takes a session and a folder that holds ``documents.parquet``
(and ``benchmark``, ``labels`` or ``conversations`` where named).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    phrases,
    quality,
    sharding,
    token_alignment,
    token_files,
    toxicity,
)
from churnwise.llm.workspace import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, and which row of each stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    placed = sharding.shard_positions(_table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents, on sets of four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.label_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal conversations, rendered for training."""
    return chat_format.render_chats(_table(spark, folder, "conversations"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and read their index back.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    files = f"{Workspace(spark, 'tokens').folder}/files"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer, end_id=2)
    return token_files.read_token_index(spark, files)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and of a sentence-piece tokenizer match in each document.

    The groups of matching ids are given as a digest. The vocabularies lie in
    the folder that ``TOKENIZER_DIR`` names.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two to four words that belong together, 2,000 for each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
