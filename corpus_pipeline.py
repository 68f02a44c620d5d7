"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Outputs are materialized in the cluster's shared
directory, so no stage is computed twice and losing an executor only causes task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm.fuzzy_lines import remove_repeated_lines
from boardwatch.llm.minhash import drop_near_duplicates
from boardwatch.llm.mixing import keyword_topic
from boardwatch.llm.packing import assign_pieces_to_sequences
from boardwatch.llm.queries import (
    SEQUENCE_TOKENS,
    TOPICS,
    build_document_pieces,
    fit_corpus_mixture,
    train_quality_model,
)
from boardwatch.llm.tables import read_documents
from boardwatch.session import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Scoring uses only the full text, so null and duplicate ids and all other columns pass through
    unchanged. Null or empty text is scored like any other, and a score of exactly 0.5 is kept.
    Nothing is dropped if there are no labels. Empty input yields empty output.
    """
    return docs.filter(
        train_quality_model(spark, docs, sf_dir).score(F.col("text")) >= 0.5
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that already appear earlier in the corpus and update `n_chars`.

    Documents left blank by deduplication are dropped. Documents with no lines removed pass through
    unchanged, even with null or empty text, as do all other columns. See `remove_repeated_lines`
    for how long lines, ties, and null and duplicate ids are handled. Empty input yields empty
    output.
    """
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("before"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("before.n_chars")).otherwise(F.length("text"))
    updated_doc = (
        F.col("before").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_docs = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_docs.select(updated_doc.alias("after")).select("after.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Documents with no words are always kept, and all columns are preserved. See
    `find_near_duplicates` for how long texts, ties, and null and duplicate ids are handled. Empty
    input yields empty output.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic.

    A null source, language or topic is its own category, and null or empty text counts as one
    token. Rows with the same id, including null, use the same random draw. All columns pass through
    unchanged. Empty input yields empty output.
    """
    _, mixture = fit_corpus_mixture(spark, docs)
    return mixture.sample(docs, topic=keyword_topic(F.col("text"), TOPICS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents: one row per piece, with its token `ids`, `sequence_id` and `offset`.

    See `split_into_pieces` and `assign_pieces_to_sequences` for how nulls, long texts, ties and
    duplicate rows are handled. Other columns are ignored. Empty input yields no pieces.
    """
    return assign_pieces_to_sequences(
        build_document_pieces(spark, docs), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
