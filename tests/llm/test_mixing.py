"""Test that a data mixture satisfies all its marginal targets simultaneously."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardwatch.llm.mixing import (
    Mixture,
    MarginTarget,
    keyword_topic,
    profile_documents,
)
from boardwatch.llm.tokens import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_token_ids,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def profile(spark):
    """Build a skewed profile where one source has half the rows, mostly in one language."""
    rng, rows = random.Random(9), []
    for doc_id in range(30_000):
        source = rng.choice(["hot"] * 4 + ["a", "a", None, f"site{doc_id % 500}"])
        lang = rng.choice(["en", "de", "en" if source == "hot" else "fr"])
        n_tokens = rng.choice([rng.randrange(200)] * 30 + [None, -5])
        classes = {"source": source, "lang": lang, "topic": doc_id % 3}
        rows.append({"doc_id": doc_id, "n_tokens": n_tokens} | classes)
    conflicting_columns = dict.fromkeys(
        ["cell", "row", "kept", "tokens", "margins"], F.lit("mine")
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumns(
        conflicting_columns
    )


def shares(rows, margin, weight_fn):
    totals = Counter()
    for row in rows:
        name = "other" if str(row[margin]).startswith("site") else row[margin]
        totals[name] += max(row.n_tokens or 0, 0) * weight_fn(row)
    return {name: total / totals.total() for name, total in totals.items()}


def test_expected_and_sampled_token_shares_match_targets(profile):
    targets = {
        "source": MarginTarget({"hot": 0.25, "absent": 0.0}, exponent=0, max_classes=2),
        "lang": MarginTarget({"en": 0.4, "de": 0.3, "fr": 0.3}),
        "topic": MarginTarget({"0": 0.5, "1": 0.5}),
    }
    expected_shares = {
        "source": dict.fromkeys(["hot", "a", None, "other"], 0.25),
        "lang": {"en": 0.4, "de": 0.3, "fr": 0.3},
        "topic": {0: 0.5, 1: 0.5, 2: 0.0},
    }
    mixture = Mixture.fit(profile, targets, budget=0.3)
    rows = mixture.decide(profile).collect()
    for margin, expected in expected_shares.items():
        assert shares(rows, margin, lambda row: row.probability) == pytest.approx(
            expected, abs=1e-6
        )
        assert shares(rows, margin, lambda row: row.kept) == pytest.approx(
            expected, abs=0.02
        )
    assert shares(rows, "kept", lambda row: 1)[True] == pytest.approx(0.3, abs=0.01)

    sample_df = mixture.sample(profile.repartition(5))
    assert sample_df.columns == profile.columns
    assert_same_rows(
        sample_df.select("doc_id"), [(row.doc_id,) for row in rows if row.kept]
    )


@pytest.mark.parametrize("case", ["ordinary", "distributed"])
def test_meets_per_source_targets_at_high_cardinality(
    spark, strained, concurrently, case
):
    def check(case):
        sizes = {f"s{n}": 100 + n for n in range(400)} | {
            None: 150,
            "null": 250,
            "other": 350,
        }
        strata = [(source, lang) for source in sizes for lang in ("en", "en", "de")]
        rows = [
            (n, *stratum, sizes[stratum[0]] + n % 5) for n, stratum in enumerate(strata)
        ]
        session = strained if case == "distributed" else spark
        profile_df = session.createDataFrame(
            rows, ["doc_id", "source", "lang", "n_tokens"]
        )
        targets = {
            "source": MarginTarget(exponent=0.5),
            "lang": MarginTarget({"de": 0.4}),
        }
        decisions = (
            Mixture.fit(profile_df, targets, budget=0.3).decide(profile_df).collect()
        )
        input_tokens = Counter()
        expected_tokens = Counter()
        for row in decisions:
            input_tokens[row.source] += row.n_tokens
            expected_tokens[row.source] += row.n_tokens * row.probability
        scale = (
            0.3
            * input_tokens.total()
            / sum(tokens**0.5 for tokens in input_tokens.values())
        )
        assert expected_tokens == pytest.approx(
            {name: scale * size**0.5 for name, size in input_tokens.items()}
        )
        assert shares(decisions, "lang", lambda row: row.probability)[
            "de"
        ] == pytest.approx(0.4)

    concurrently(check)


def test_undersized_class_is_fully_retained(profile):
    mixture = Mixture.fit(profile, {"lang": MarginTarget({"fr": 0.9})}, budget=0.5)
    probabilities = dict(
        mixture.decide(profile).select("lang", "probability").distinct().collect()
    )
    assert probabilities["fr"] == 1 and 0 < probabilities["en"] == pytest.approx(
        probabilities["de"]
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS * 2, "chessboard and knight " * 9_000]]
)
def test_handles_edge_case_documents(spark, texts):
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    docs_df = documents(spark, rows).withColumns(
        {"source": F.lit(None), "lang": F.lit("en")}
    )
    profile_df = profile_documents(
        docs_df, Tokenizer(spark, tokenizer_path(), 0, by_word=True), 8
    )
    mixture = Mixture.fit(
        profile_df, dict.fromkeys(["source", "lang", "topic"], MarginTarget()), budget=1
    )
    expected = [
        (doc_id, len(reference_token_ids(text, 0)), True) for doc_id, text in rows
    ]
    assert_same_rows(
        mixture.decide(profile_df).select("doc_id", "n_tokens", "kept"), expected
    )
    assert_same_rows(
        mixture.sample(docs_df, topic=keyword_topic(F.col("text"), 8)),
        docs_df.collect(),
    )


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "Gambits, gambits and an endgame",
        "gambits",
        "endgame",
        "no long word",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    topics = dict(
        docs_df.select("doc_id", keyword_topic(F.col("text"), 1_000)).collect()
    )
    assert topics[0] == topics[1] != topics[2] and topics[3] is topics[4] is None


def test_texts_without_repeated_words_are_evenly_distributed_across_topics(spark):
    generator = TextGenerator(6)
    texts = [
        " ".join(f"{word}x{n}" for word in set(generator.words(30)))
        for n in range(2_000)
    ]
    docs_df = documents(spark, enumerate(texts))
    counts = Counter(
        topic for (topic,) in docs_df.select(keyword_topic(F.col("text"), 8)).collect()
    )
    assert counts == pytest.approx(dict.fromkeys(range(8), 250), rel=0.25)
