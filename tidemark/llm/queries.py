"""Named queries: each applies one operator to a whole table of the folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import (
    bpe, collocations, language, license_scan, mixing, ngram_join, pseudo_likelihood, quality_classifier, quality_rules, secret_scan,
    vector_search,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and high-entropy strings of every document, as counts, digest and spans."""
    return secret_scan.secret_digests(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level BPE vocabulary and decoded again.

    ``ranks`` is the path of a rank file; by default the 50k vocabulary in ``TOKENIZER_DIR``.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.token_digests(table(spark, root, "documents"), bpe.read_ranks(path))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document from a byte-level convolutional network."""
    return quality_classifier.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether rules weighed by their accuracy keep it."""
    return quality_rules.quality_verdicts(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted with a string kernel."""
    return language.identify_languages(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How well every document's words are predicted from the words around them."""
    return pseudo_likelihood.score_documents(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, by source weights."""
    return mixing.words_taken(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    return vector_search.nearest_vectors(table(spark, root, "embeddings"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document, and how many near copies it has."""
    return ngram_join.similarity_classes(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names, and where its plain notices stand."""
    return license_scan.license_labels(table(spark, root, "documents"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, of two to five words."""
    return collocations.collocations(table(spark, root, "documents"))
