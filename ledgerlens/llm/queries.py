"""Jobs of (spark, tables_dir) over the text tables of a folder.

Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe,
    language_id,
    license_digests,
    log_bilinear,
    quality_divergence,
    simhash_links,
    source_mixing,
    substring_dedup,
    token_blocks,
)
from ledgerlens.llm.batches import read_vocabulary
from ledgerlens.storage import work_dir

END_OF_DOCUMENT = 1


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold: doc_id, text, removed_chars."""
    return substring_dedup.remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score.

    A fifth of the documents, picked by a checksum of the id, is held out of
    the training, so their labels measure the accuracy.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    pieces = language_id.vocabulary_pieces(vocabulary_path("piece_bpe_32k.model"))
    languages, shares = language_id.fit_languages(docs.where(~held_out), pieces)
    found = language_id.predict_language(F.col("text"), pieces, languages, shares)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_divergence.rate_quality(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes: doc_id, size, source_size, target, taken."""
    mixed = source_mixing.mix_sources(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as token files and list them from there."""
    path = work_dir(spark, "token-files", fresh=True)
    vocabulary = read_vocabulary(vocabulary_path("word_bpe_49k.json"))
    token_blocks.write_token_files(documents(spark, tables_dir), path, vocabulary, END_OF_DOCUMENT)
    return token_blocks.read_token_documents(spark, path)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is, and those its lines name."""
    return license_digests.scan_licenses(documents(spark, tables_dir), license_digests.known_licenses(spark))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint (hex), component_id."""
    groups = simhash_links.near_duplicate_groups(documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    digests = byte_bpe.token_digests(F.col("text"), vocabulary)
    return documents(spark, tables_dir).select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document.

    A seventh of the documents, picked by a checksum of the id, is held out of the training.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = log_bilinear.score_texts(docs, log_bilinear.fit_model(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
