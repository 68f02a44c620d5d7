"""Test the quality classifier on synthetic prose and junk text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardwatch.llm.quality import fit_svm, fit_quality, log_count_ratios
from boardwatch.operators.literals import literal_table
from boardwatch.schemas import INT, LONG, make_schema
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents


def labels(spark, rows):
    return literal_table(spark, rows, make_schema(doc_id=LONG, label=INT))


def collect_scores(model, docs_df):
    return docs_df.select("doc_id", model.score(F.col("text"))).collect()


def test_classifies_held_out_junk_and_prose(spark):
    generator = TextGenerator(2)
    formatters = [" ".join] * 4 + [
        " | ".join,
        "### ".join,
        lambda words: f"{words[0]} " * len(words),
    ]
    rows = [
        (n, formatters[n % 7](generator.words(generator.randint(20, 200))))
        for n in range(700)
    ]
    # Junk at the very end of a long text must still affect its score.
    prose = generator.text(40_000)
    edge_cases = [
        (-1, prose),
        (-2, f"{prose} a | b | c"),
        *[(None, text) for text in EDGE_CASE_TEXTS],
        rows[0],
    ]
    valid_labels = [(n, int(n % 7 < 4)) for n in range(400)]
    invalid_labels = [(None, 1), (0, 1), (1, 0), (2, None), (3, 7), (10**9, 0)]
    docs_df = documents(spark, rows + edge_cases)

    scores = collect_scores(
        fit_quality(
            docs_df, labels(spark, valid_labels + invalid_labels), max_examples=300
        ),
        docs_df,
    )
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        np.mean([(score_by_id[n] >= 0.5) == (n % 7 < 4) for n in range(400, 700)])
        >= 0.99
    )
    assert score_by_id[-2] < score_by_id[-1]


def test_detects_rare_spam_by_vocabulary(spark):
    generator = TextGenerator(7)
    # Synthetic spam formatted like prose makes up 12 of the 1,500 labelled texts.
    spam_words = [f"{word}zz" for word in sorted(set(generator.words(70)))]
    spam = [" ".join(generator.sample(spam_words, 40)) for _ in range(32)]
    prose = [generator.text(40) for _ in range(1_220)]
    junk = [" | ".join(generator.words(40)) for _ in range(288)]
    train_df = documents(spark, enumerate(prose[:1_200] + junk + spam[:12]))
    model = fit_quality(
        train_df, labels(spark, [(n, int(n < 1_200)) for n in range(1_500)])
    )
    scores = collect_scores(
        model, documents(spark, enumerate(prose[1_200:] + spam[12:]))
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(20))


@pytest.mark.parametrize(
    ("given", "sign"), [([], 0), ([(1, 1)], 1), ([(1, 0), (2, None)], -1)]
)
def test_predictions_are_constant_when_a_class_is_missing(
    spark, concurrently, given, sign
):
    def check(given, sign):
        docs_df = documents(spark, [(1, "some text"), (2, None)])
        model = fit_quality(docs_df, labels(spark, given))
        assert [
            np.sign(score - 0.5) for _, score in collect_scores(model, docs_df)
        ] == [sign, sign]

    concurrently(check)


def test_empty_tables_and_texts(spark):
    labels_df = labels(spark, [(1, 1), (2, 0), (3, 0)])
    empty_df = documents(spark, [])
    blank_df = documents(spark, [(1, ""), (2, None), (3, " ")])
    assert collect_scores(fit_quality(empty_df, labels_df), empty_df) == []
    assert all(
        score < 0.5
        for _, score in collect_scores(fit_quality(blank_df, labels_df), blank_df)
    )


def test_log_count_ratios():
    ratios = log_count_ratios(np.array([2, 0]), np.array([0, 0]))
    assert ratios == pytest.approx(np.log([1.5, 0.5]))


def test_svm_solver_minimises_hinge_loss():
    rng = np.random.default_rng(5)
    features = rng.random((80, 6)) < 0.4
    scales = rng.normal(size=6)
    signs = np.sign(features @ scales + rng.normal(size=80))

    def objective(params):
        margins = signs * (features @ (scales * params[:-1]) + params[-1])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    feature_indices = list(map(np.flatnonzero, features))
    fitted_params = np.append(
        *fit_svm(feature_indices, signs, scales, 0.5, 1e-7, max_passes=5_000)
    )
    perturbed_params = fitted_params + rng.normal(scale=0.02, size=(500, 7))
    assert objective(fitted_params) <= min(map(objective, perturbed_params))
