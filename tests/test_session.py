"""Test shared storage of intermediate data, predicate pushdown and column pruning."""

from types import SimpleNamespace

import pytest

from boardwatch.catalog import JOBS
from boardwatch.session import (
    cut_lineage,
    passing_shuffles,
    get_shared_dir,
    materialize_as_parquet,
)
from tests.compare import get_physical_plan


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in get_shared_dir(spark)
    assert all(
        checkpoint_dir in file
        for file in materialize_as_parquet(spark.range(3)).inputFiles()
    )
    assert b"ReliableCheckpointRDD" in cut_lineage(spark.range(3)).rdd.toDebugString()


@pytest.mark.parametrize("choice", [None, "false", "true"])
def test_shuffle_cleanup_context_restores_session_config(spark, choice):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if choice:
        session.conf.set(config_key, choice)
    with passing_shuffles(session):
        assert session.conf.get(config_key) == (choice or "true")
    assert session.conf.get(config_key, None) == choice


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("tracked_games", "EqualTo(http_status,200)", "moves"),
        ("topic_index_reconcile", "EqualTo(topic,all_games)", "sent_at"),
        ("outcome_by_rating_gap", "IsNotNull(id)", "opening_name"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, given_dir, name, pushed, unread
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(JOBS[name](session, given_dir))
    scans = "".join(line for line in plan.splitlines() if "FileScan" in line)
    assert pushed in scans and unread not in scans
