"""Tests that skew handling spreads hot keys across tasks and matches plain windows and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardwatch.operators.joins import LookupJoin, StaticTable, fits_broadcast, lookup
from boardwatch.operators.picks import (
    MAX_TOP_ROWS,
    first_row_per_key,
    last_row_per_key,
    top_n_per_key,
)
from boardwatch.operators.skew import HotKeys
from boardwatch.operators.timeline import (
    Lead,
    Lag,
    RemainingMin,
    RunningCount,
    RunningMax,
    RunningSum,
    Timeline,
)
from boardwatch.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import assert_same_rows, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many shuffle partitions and no AQE coalescing or broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_BYTES, -1)
    session.conf.set(HOT_KEY_ROWS, 100)
    return session


def make_skewed_df(session, hot_key="'hot'"):
    """Build a DataFrame with a third of its rows on one key and time, and long runs of nulls."""
    return session.range(NUM_ROWS).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id % 500)) AS key",
        "if(id % 3 = 0, 7, hash(id) % 50) AS at",
        "id",
        "if(id % 1500 < 700 OR id % 11 = 0, NULL, hash(id, 1) % 1000) AS value",
    )


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL", "string(id)"])
def test_timeline_scans_match_window_functions(wide, hot_key):
    df = make_skewed_df(wide, hot_key)
    timeline = Timeline.of(df, ["key"], ["at", "id"]).scan(
        before=Lag("value"),
        after=Lead("value"),
        total=RunningSum("value"),
        highest=RunningMax("value"),
        lowest=RemainingMin("value"),
    )
    timeline = timeline.scan(rises=RunningCount(F.col("value") > F.col("before")))

    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.lag("value").over(window).alias("before"),
        F.lead("value").over(window),
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.min("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
    ).withColumn("rises", F.count_if(F.col("value") > F.col("before")).over(window))
    assert_same_rows(timeline.rows, expected_df.collect())


def test_timeline_scan_splits_hot_key_across_partitions(wide):
    numbered_df = (
        Timeline.of(make_skewed_df(wide), ["key"], ["at", "id"])
        .scan(number=RunningCount())
        .rows
    )
    assert get_max_partition_size(numbered_df.filter("number > 0")) < NUM_ROWS / 12


def test_only_keys_above_skew_threshold_are_hot(wide):
    assert not HotKeys.of(make_skewed_df(wide, "string(id)"), ["key"])
    assert not HotKeys.of(make_skewed_df(wide).limit(150), ["key"])
    df = make_skewed_df(wide)
    assert (
        NUM_ROWS / 3
        <= df.filter(HotKeys.of(df, ["key"]).is_hot()).count()
        < NUM_ROWS / 3 + 100
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(wide, how):
    df = make_skewed_df(wide, "if(id % 2 = 0, '5', NULL)")
    lookup_df = wide.range(0, 400).selectExpr("string(id % 300) AS key", "id AS found")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
    )


def test_salted_lookup_spreads_hot_key_when_join_key_types_differ(wide):
    df = make_skewed_df(wide, "'5'").withColumn("key", F.col("key").cast("int"))
    joined_df = lookup(df, wide.range(500).toDF("key"), ["key"], "inner")
    assert joined_df.count() == NUM_ROWS
    assert get_max_partition_size(joined_df) < NUM_ROWS / 6


def test_prepartitioned_join_avoids_extra_shuffle(wide):
    df = make_skewed_df(wide)
    joiner = LookupJoin(df, ["key"], broadcast=False)
    joined_df = joiner.join(
        joiner.arrange(df), wide.range(9).selectExpr("string(id) AS key")
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(("keys", "narrowing"), [(30, "In(_hash"), (1_500, "LeftSemi")])
def test_large_static_table_is_filtered_to_batch_keys_before_shuffle(
    spark, keys, narrowing
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 30_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = session.range(NUM_ROWS).selectExpr("abs(id) AS key", "-id AS found")
    table = StaticTable.of(lookup_df, ["key"])
    batch_df = session.range(keys + 1).selectExpr(f"int(id % {keys} - 1) AS key")
    joined_df = batch_df.transform(table.lookup_for(batch_df))
    assert not table.is_small
    assert (
        narrowing in get_physical_plan(joined_df).split("Exchange hashpartitioning")[-1]
    )
    assert_same_rows(
        joined_df, [(-1, None)] * 2 + [(key, -key) for key in range(keys - 1)]
    )


def test_fits_broadcast_checks_size_in_bytes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 10_000)
    assert fits_broadcast(session.range(10).selectExpr("repeat('a', 900) AS text"))
    assert not fits_broadcast(session.range(10).selectExpr("repeat('é', 900) AS text"))
    assert not fits_broadcast(session.range(1000))


def test_first_and_last_row_per_key_return_whole_rows_including_nulls(spark):
    df = spark.sql(
        "VALUES ('a', 2, 'x'), ('a', 1, NULL), (NULL, 5, 'y') AS t(key, at, value)"
    )
    assert_same_rows(
        first_row_per_key(df, ["key"], ["at"]), [("a", 1, None), (None, 5, "y")]
    )
    latest_df = last_row_per_key(df, ["key"], ["at"], copies=F.count("*"))
    assert_same_rows(latest_df, [("a", 2, "x", 2), (None, 5, "y", 1)])


def test_top_n_applies_window_group_limit_before_shuffle(wide):
    plan_stages = get_physical_plan(
        top_n_per_key(make_skewed_df(wide), ["key"], ["id"], MAX_TOP_ROWS)
    ).split("Exchange")
    assert "WindowGroupLimit" in plan_stages[-1]


def test_top_n_above_window_group_limit_threshold_matches_row_number(wide):
    df, n = make_skewed_df(wide), MAX_TOP_ROWS + 1
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS pos"
    )
    expected = ranked_df.filter(F.col("pos") <= n).collect()
    assert max(row.pos for row in expected) == n
    assert_same_rows(top_n_per_key(df, ["key"], [F.desc("id")], n), expected)
