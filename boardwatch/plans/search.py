"""Full-text search over completed games."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.literals import literal_table
from boardwatch.schemas import DOUBLE, SIDES, STRING, make_schema
from boardwatch.session import cut_lineage
from boardwatch.sources.tables import read_games

SEARCH_QUERIES = ("Gambit trap", "defence: countergambit line", "QUORVEX_SIMUL attack")
SEARCH_FIELDS = (*SIDES, "opening_name")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def ended_game_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCH_QUERIES
) -> DataFrame:
    """Search completed games by player and opening name, and score matches with BM25.

    Returns one row per query and game containing any query term. Matching is whole-word and
    case-insensitive. All queries share one pass over the games, which keeps only the query terms.
    """
    queries = literal_table(spark, zip(set(searches)), make_schema(search_text=STRING))
    query_term_pairs = queries.select(
        "*", F.explode(F.array_distinct(_words(F.col("search_text"))))
    ).collect()
    query_terms = sorted({term for _, term in query_term_pairs})

    game = F.struct("id", *SEARCH_FIELDS)
    games = cut_lineage(
        read_games(spark, data_dir)
        .select(
            game.alias("game"), _words(F.concat_ws(" ", *SEARCH_FIELDS)).alias("words")
        )
        .withColumn("hits", F.filter("words", lambda word: word.isin(query_terms)))
        .select(
            F.when(F.array_size("hits") > 0, F.col("game")).alias("game"),
            F.array_size("words").alias("length"),
            "hits",
        )
    )
    doc_length = F.nullif(F.col("length"), F.lit(0))
    doc_freq_aggs = [F.count_if(F.array_contains("hits", term)) for term in query_terms]
    num_docs, mean_length, *doc_freqs = games.agg(
        F.count(doc_length), F.avg(doc_length), *doc_freq_aggs
    ).first()
    idf = {
        term: math.log(1 + (num_docs - n + 0.5) / (n + 0.5))
        for term, n in zip(query_terms, doc_freqs)
    }
    idf_rows = [(query, term, idf[term]) for query, term in query_term_pairs]
    term_weights = literal_table(
        spark, idf_rows, make_schema(search_text=STRING, word=STRING, rarity=DOUBLE)
    )

    term_freq = F.array_size("hits") - F.array_size(
        F.array_remove("hits", F.col("word"))
    )
    relative_length = F.col("length") / (mean_length or 1)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    score = F.sum(F.col("rarity") * term_freq / (term_freq + length_norm))
    return (
        games.select("*", "game.*", F.explode(F.array_distinct("hits")).alias("word"))
        .join(F.broadcast(term_weights), "word")
        .groupBy("search_text", "id", *SEARCH_FIELDS)
        .agg(F.count("*").cast("int").alias("matched_words"), score.alias("score"))
    )


def _words(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), lambda word: F.lower(word)
    )
