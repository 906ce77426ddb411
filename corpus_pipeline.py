"""The corpus pipeline: from raw documents to token ids of a balanced mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes every stage's result as Parquet below the session's shared work folder
and reads it again for the next, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language_id, simhash_links, source_mixing, substring_dedup
from ledgerlens.llm.batches import read_vocabulary
from ledgerlens.llm.queries import documents, vocabulary_path
from ledgerlens.storage import Scratch


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; empty, NULL and letterless texts go.

    The languages are learned from the labelled documents. If no row has a
    label, every text with a letter stays.
    """
    pieces = language_id.vocabulary_pieces(vocabulary_path("piece_bpe_32k.model"))
    languages, shares = language_id.fit_languages(docs, pieces)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(F.col("text"), pieces, languages, shares)
    return docs.where(found["lang_pred"] != language_id.UNKNOWN)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Rows that repeat an id stay together, and rows without an id stay.
    """
    groups = simhash_links.near_duplicate_groups(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; ``n_chars`` follows the text."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, once for each time it takes them."""
    copies = source_mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, lang, source, ids, n_tokens, and whether the ids decode to the text again."""
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    return byte_bpe.tokenize_documents(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last result."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs, before = documents(spark, tables_dir), None
    for _, stage in STAGES:
        result = scratch.write(stage(spark, docs, tables_dir))
        if before is not None:
            scratch.drop(before)
        docs = before = result
    return docs
