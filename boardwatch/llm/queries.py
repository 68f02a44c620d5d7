"""Jobs that run the corpus operators on full tables with production settings.

Each job takes a Spark session and the data directory. It returns a compact report, with checksums
in place of texts and token ids; the operators themselves return the full data.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm.fuzzy_lines import remove_repeated_lines
from boardwatch.llm.license_templates import NOTICES, PHRASES
from boardwatch.llm.licenses import scan_licenses
from boardwatch.llm.minhash import find_near_duplicates
from boardwatch.llm.mixing import Mixture, MarginTarget, profile_documents
from boardwatch.llm.neighbours import build_index, find_nearest_neighbours
from boardwatch.llm.packing import split_into_pieces, assign_pieces_to_sequences
from boardwatch.llm.quality import QualityModel, fit_quality
from boardwatch.llm.similar_vectors import link_similar_vectors
from boardwatch.llm.substrings import remove_repeated_passages
from boardwatch.llm.tables import read_documents, read_embeddings, read_labels
from boardwatch.llm.token_files import read_token_files, write_token_files
from boardwatch.llm.tokens import Tokenizer
from boardwatch.session import new_scratch_dir, materialize_as_parquet

SEQUENCE_TOKENS = 2_048
PASSAGE_WORDS = 13
MIN_COSINE = 0.95
NEIGHBOURS = 5

# Fraction of tokens to sample. Each marginal distribution is flattened by its target's exponent.
TOKEN_BUDGET = 0.6
TOPICS = 8
MIXTURE_TARGETS = {
    "source": MarginTarget(exponent=0.5),
    "lang": MarginTarget(exponent=0.7),
    "topic": MarginTarget(exponent=0.7),
}


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines; report line counts and remaining text per document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Accuracy can be measured on the `held_out` rows."""
    docs = read_documents(spark, data_dir)
    score = train_quality_model(spark, docs, data_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and a hash of the kept text."""
    docs = read_documents(spark, data_dir)
    deduped = remove_repeated_passages(docs, PASSAGE_WORDS, keep_spacing=False)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component and whether it is kept."""
    return link_similar_vectors(read_embeddings(spark, data_dir), MIN_COSINE)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back to report on each document."""
    token_dir = output_dir or new_scratch_dir(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), token_dir, load_word_tokenizer(spark, end_id=1)
    )
    stored = read_token_files(spark, token_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last phrase match.

    `score` is the fraction of its words covered by any notice or phrase.
    """
    scanned = scan_licenses(read_documents(spark, data_dir), PHRASES + NOTICES)
    phrase_matches = F.filter(
        "matches", lambda match: match.label.isin([phrase.label for phrase in PHRASES])
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn("base", phrase_matches).select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        (F.col("n_matched") / F.greatest("n_words", F.lit(1))).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is divisible by 50, excluding itself."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return find_nearest_neighbours(
        materialize_as_parquet(build_index(embeddings)), queries, NEIGHBOURS
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's categories, token count, sampling probability and sampling decision."""
    profile, mixture = fit_corpus_mixture(spark, read_documents(spark, data_dir))
    return mixture.decide(profile)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its assigned training sequence and offset."""
    pieces = build_document_pieces(spark, read_documents(spark, data_dir))
    return assign_pieces_to_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)


def load_word_tokenizer(
    spark: SparkSession, end_id: int, folder: str | None = None
) -> Tokenizer:
    """Load the corpus tokenizer from `folder`, defaulting to $TOKENIZER_DIR."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer(spark, path, end_id, by_word=True)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_labels(spark, data_dir).filter(~_is_held_out())
    return fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def fit_corpus_mixture(
    spark: SparkSession, docs: DataFrame
) -> tuple[DataFrame, Mixture]:
    """Return the documents' categories and token counts, and the mixture fitted to them."""
    profile = materialize_as_parquet(
        profile_documents(docs, load_word_tokenizer(spark, end_id=0), TOPICS)
    )
    return profile, Mixture.fit(profile, MIXTURE_TARGETS, TOKEN_BUDGET)


def build_document_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing, each with its token `ids` and their checksum."""
    pieces = split_into_pieces(
        docs, load_word_tokenizer(spark, end_id=0), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    """Flag the holdout set: a third of the documents, whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
