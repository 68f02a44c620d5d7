"""Test the corpus jobs on the provided tables against SQL or Python reference implementations."""

import math
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from boardwatch.llm import queries, statements
from tests.compare import assert_same_rows
from tests.llm.corpora import reference_token_ids, read_parquet_rows


def make_sql_check(job, statement):
    def check(spark, data_dir):
        with duckdb.connect(config={"threads": 2}) as connection:
            for name in ("documents", "embeddings"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = connection.sql(statement)
            actual_df = job(spark, data_dir)
            assert actual_df.columns == expected.columns
            assert_same_rows(actual_df, expected.fetchall())

    return check


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def held_out_accuracy_is_high(spark, data_dir):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        ids = [row["doc_id"] for row in held_out if row["quality"] == quality]
        assert (
            np.mean([predictions[doc_id].predicted == quality for doc_id in ids])
            >= 0.95
        )


def files_hold_the_ids(spark, data_dir):
    expected, start = [], 0
    for doc in sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = reference_token_ids(doc["text"], 1)
        expected.append((doc["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, data_dir), expected)


def phrases_are_found(spark, data_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        text = (doc["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        ngrams = {
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        }
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (doc["doc_id"], len(words), len(matches), *match_bounds, labels)
        )
    rows = queries.license_scan(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert {"mit", "gpl,gpl-3.0"} <= {row.labels for row in rows}
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )


def packing_is_whole_and_tight(spark, data_dir):
    rows = queries.sequence_packing(spark, data_dir).collect()
    sequence_lengths = defaultdict(int)
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        ids = reference_token_ids(doc["text"], 0)
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], piece_index, start, len(piece), checksum(piece))
            )
    assert_same_rows([row[:5] for row in rows], expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def neighbours_are_the_nearest(spark, data_dir):
    rows = read_parquet_rows(data_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    similarities = vectors[ids % 50 == 0] @ vectors.T / np.linalg.norm(vectors, axis=1)
    exact_top_k = dict(zip(ids[ids % 50 == 0], ids[np.argsort(-similarities)[:, 1:6]]))
    actual = queries.nearest_vectors(spark, data_dir).collect()
    assert sum(
        row.vec_id in exact_top_k[row.query_id] for row in actual
    ) >= 0.95 * 5 * len(exact_top_k)


def the_mixture_meets_its_budget(spark, data_dir):
    rows = queries.source_mixing(spark, data_dir).collect()
    assert len(rows) == len(read_parquet_rows(data_dir, "documents"))
    token_fraction = np.average(
        [row.probability for row in rows], weights=[row.n_tokens for row in rows]
    )
    assert token_fraction == pytest.approx(queries.TOKEN_BUDGET, abs=0.01)


def no_line_is_left_twice(spark, data_dir):
    rows = queries.fuzzy_line_dedup(spark, data_dir).collect()
    output_lines = [
        line
        for row in rows
        for line in row.text.split("\n")
        if re.search(r"[^\W_]", line)
    ]
    input_lines = {
        line
        for doc in read_parquet_rows(data_dir, "documents")
        for line in doc["text"].split("\n")
    }
    assert set(output_lines) <= input_lines and 0.95 * len(input_lines) < len(
        set(output_lines)
    ) == len(output_lines)


CHECKS = {
    "fuzzy_line_dedup": no_line_is_left_twice,
    "minhash_dedup": make_sql_check(
        queries.minhash_dedup, statements.MINHASH_DEDUP_SQL
    ),
    "substring_dedup": make_sql_check(
        queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL
    ),
    "embedding_dedup": make_sql_check(
        queries.embedding_dedup, statements.EMBEDDING_DEDUP_SQL
    ),
    "quality_scores": held_out_accuracy_is_high,
    "token_files": files_hold_the_ids,
    "license_scan": phrases_are_found,
    "nearest_vectors": neighbours_are_the_nearest,
    "source_mixing": the_mixture_meets_its_budget,
    "sequence_packing": packing_is_whole_and_tight,
}


@pytest.mark.parametrize("name", CHECKS)
def test_corpus_job_on_provided_tables(spark, given_dir, concurrently, name):
    concurrently(lambda name: CHECKS[name](spark, given_dir))
