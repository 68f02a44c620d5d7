"""Audit jobs for the message broker's topics."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.operators.literals import literal_table
from boardwatch.operators.wire import decode, is_result
from boardwatch.schemas import (
    ENDED_GAME_SCHEMA,
    ENDED_TOPIC,
    LIVE_GAME_SCHEMA,
    LIVE_TOPIC,
    RESULT_FIELDS,
    STRING,
    make_schema,
)
from boardwatch.session import get_shuffle_partitions
from boardwatch.sources.tables import read_for_parsing, read_table

ALLOWED_LATENESS_SECONDS = (0, 10, 60, 600, 3600, 86400)


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each watermark delay would drop, to help tune state retention.

    Lateness is how far a message's `sent_at` lags the maximum `sent_at` already seen on its topic.
    """
    messages = read_table(spark, data_dir, "topic_messages").drop("payload")
    with_max_time = _with_max_event_time(messages)
    lateness = F.col("newest") - F.col("sent_at")
    count_exprs = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.count("*").alias("messages"),
            F.count_if(lateness > timedelta(seconds=seconds)).alias("late_messages"),
        )
        for seconds in ALLOWED_LATENESS_SECONDS
    ]
    return (
        with_max_time.groupBy("topic")
        .agg(F.array(*count_exprs).alias("tallies"))
        .select("topic", F.inline("tallies"))
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def topic_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each topic's payload fields with its consumer's schema.

    A fixed schema silently drops undeclared fields and returns null for fields that producers have
    removed or renamed. `first_sent` and `last_sent` show when such changes happened.
    """
    field_names = F.array_distinct(F.json_object_keys(F.col("payload").cast("string")))
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    sent = messages.select(
        "topic", "sent_at", F.explode(field_names).alias("field_name")
    )
    schemas = {LIVE_TOPIC: LIVE_GAME_SCHEMA, ENDED_TOPIC: ENDED_GAME_SCHEMA}
    declared = literal_table(
        spark,
        [(topic, name) for topic, schema in schemas.items() for name in schema.names],
        make_schema(topic=STRING, field_name=STRING),
    )
    by_field = sent.unionByName(declared, allowMissingColumns=True).groupBy(
        "topic", "field_name"
    )
    return by_field.agg(
        F.bool_or(F.col("sent_at").isNull()).alias("is_declared"),
        F.count("sent_at").alias("messages"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def topic_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the results topic with the ended index by game id.

    `state` is 'only_topic', 'only_index', 'equal' or 'different', based on the latest record on
    each side; `differing` lists the mismatched fields.
    """
    messages = read_for_parsing(spark, data_dir, "topic_messages").filter(is_result())
    sent = _get_latest_results(
        decode(messages, "id", *RESULT_FIELDS), "message_id", "messages", "sent"
    )
    documents = read_table(spark, data_dir, "ended_docs")
    indexed = _get_latest_results(documents, "doc_id", "documents", "indexed")

    state = (
        F.when(F.col("documents").isNull(), "only_topic")
        .when(F.col("messages").isNull(), "only_index")
        .when(F.col("sent") == F.col("indexed"), "equal")
        .otherwise("different")
    )
    mismatched_fields = [
        F.when(~F.col("sent")[name].eqNullSafe(F.col("indexed")[name]), name)
        for name in RESULT_FIELDS
    ]
    return sent.join(indexed, "id", "full").select(
        "id",
        state.alias("state"),
        F.zeroifnull("messages").alias("messages"),
        F.zeroifnull("documents").alias("documents"),
        F.when(state == "different", F.concat_ws(",", *mismatched_fields)).alias(
            "differing"
        ),
    )


def _get_latest_results(
    results: DataFrame, order_col: str, count_col: str, result_col: str
) -> DataFrame:
    latest_result = F.max_by(F.struct(*RESULT_FIELDS), order_col)
    by_game = results.filter(F.col("id").isNotNull()).groupBy("id")
    return by_game.agg(F.count("*").alias(count_col), latest_result.alias(result_col))


def _with_max_event_time(messages: DataFrame) -> DataFrame:
    """Add `newest`, the running maximum of `sent_at` per topic in `message_id` order.

    Messages are bucketed by quantiles of `message_id`. A small aggregate supplies each bucket with
    the maximum of the preceding buckets, so the messages themselves are shuffled only once.
    """
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
    boundaries = messages.agg(F.percentile_approx("message_id", quantiles)).first()[
        0
    ] or [0]
    splits = [-math.inf, *sorted(set(map(float, boundaries))), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="message_id", outputCol="stretch")
    bucketed = bucketizer.transform(messages)
    keys = ["topic", "stretch"]

    window = Window.partitionBy("topic").orderBy("stretch")
    preceding_max = F.max(F.max("sent_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.max("sent_at").over(Window.partitionBy(*keys).orderBy("message_id"))
    joined = bucketed.join(
        bucketed.groupBy(*keys).agg(preceding_max.alias("earlier")), keys
    )
    return joined.withColumn("newest", F.greatest(running_max, "earlier"))
