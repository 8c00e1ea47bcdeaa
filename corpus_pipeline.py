"""From raw documents to token ids: five stages, each over all that the one before kept.

Null and empty texts, and those without a letter, go in the first stage.  Of rows with the same text one
stays after the second.  The source mix repeats documents on purpose.  A table without rows gives
one without rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, language, mixing, ngram_join, secret_scan
from tidemark.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or in none of the languages that the documents are labelled with."""
    return language.identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return ngram_join.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials and other secrets inside the texts."""
    return secret_scan.redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, by the 50k vocabulary in ``TOKENIZER_DIR``."""
    return bpe.encode_documents(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``.

    Each result is written under ``spark.checkpoint.dir`` and read again, so a stage neither
    repeats the work of earlier ones nor loses it with an executor.  What a stage wrote is removed
    once the next one is done.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            used = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            used.getFileSystem(spark._jsc.hadoopConfiguration()).delete(used, True)
    return docs
