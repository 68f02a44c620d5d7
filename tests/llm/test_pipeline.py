"""Each pipeline stage takes effect and passes edge-case rows through. All texts are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boardwatch.session import get_shared_dir, materialize_as_parquet
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_token_ids,
)

BANNER = "subscribe to our invented newsletter"
GOOD, JUNK = range(200), range(200, 260)
COPY, REWRAPPED, LONG = 300, 301, 302


def make_corpus(spark, rows):
    source = F.when(
        F.col("doc_id") % 3 > 0, F.concat(F.lit("src"), F.col("doc_id") % 2)
    )
    columns = {
        "lang": F.lit("en"),
        "source": source,
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(columns)


def write_labels(folder, labels):
    ids = pa.array(labels, pa.int64())
    qualities = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": qualities}), folder / "labels.parquet"
    )


def run_pipeline_stages(spark, folder, rows):
    """Return each stage's output rows. Every stage except the last must preserve the schema."""
    docs_df, results = make_corpus(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, str(folder)))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        results[name] = docs_df.collect()
    assert {(row.before, row.n_removed, row.kept) for row in results["mixing"]} == {
        ("mine",) * 3
    }
    first_pieces = [
        (row.doc_id, row.length) for row in results["packing"] if row.piece == 0
    ]
    expected = [
        (row.doc_id, min(len(reference_token_ids(row.text, 0)), 2048))
        for row in results["mixing"]
    ]
    assert_same_rows(first_pieces, expected)
    return results


def planted_cases(spark, folder):
    generator = TextGenerator(11)
    texts = {n: f"{BANNER}\n{generator.text(80)}" for n in GOOD}
    texts |= {n: " | ".join(generator.words(80)) for n in JUNK}
    words = texts[1].split("\n")[1].split(" ")
    texts[REWRAPPED] = " ".join(words[:40]) + "\n" + " ".join(words[40:])
    texts |= {COPY: texts[2], LONG: generator.text(20_000)}
    write_labels(folder, {n: int(n in GOOD) for n in [*GOOD, *JUNK][::2]})

    results = run_pipeline_stages(spark, folder, texts.items())
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in results.items()
    }
    assert ids_by_stage["quality"] == {*GOOD, COPY, REWRAPPED, LONG}
    assert ids_by_stage["line_dedup"] == {*GOOD, REWRAPPED, LONG}
    assert [row.doc_id for row in results["line_dedup"] if BANNER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert ids_by_stage["near_dedup"] == {*GOOD, LONG}
    assert ids_by_stage["mixing"] < ids_by_stage["near_dedup"]


def odd_rows(spark, folder):
    write_labels(folder, {})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    results = run_pipeline_stages(spark, folder, rows)
    assert_same_rows([(row.doc_id, row.text) for row in results["near_dedup"]], rows)


def an_empty_table(spark, folder):
    write_labels(folder, {1: 1})
    make_corpus(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).collect() == []


@pytest.mark.parametrize("case", [planted_cases, odd_rows, an_empty_table])
def test_pipeline_stages(spark, tmp_path_factory, concurrently, case):
    concurrently(lambda case: case(spark, tmp_path_factory.mktemp(case.__name__)))


def test_line_dedup_has_small_shared_storage_footprint(spark):
    generator = TextGenerator(12)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    texts = [
        "\n".join([BANNER, *(generator.text(12) for _ in range(40))])
        for _ in range(300)
    ]
    existing_files = set(shared_dir.rglob("part-*"))
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, make_corpus(spark, enumerate(texts)), ""
    )
    assert [row.doc_id for row in deduped_df.collect() if BANNER in row.text] == [0]
    added_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("part-*")) - existing_files
    )
    assert added_bytes < sum(map(len, texts)) / 10


def test_line_dedup_does_not_sample(spark, monkeypatch):
    generator = TextGenerator(13)
    line = generator.text(30)
    docs_df = make_corpus(spark, [(n, generator.varied(line, 2)) for n in range(20)])
    monkeypatch.setattr(
        type(docs_df), "sample", lambda *_, **__: pytest.fail("A sample was taken.")
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert [row.doc_id for row in deduped_df.collect()] == [0]
