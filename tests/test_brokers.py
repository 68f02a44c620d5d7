"""Test topics and indices backed by files, Kafka and a search cluster. Host names are placeholders."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from boardwatch.operators.literals import literal_table
from boardwatch.schemas import LONG, TABLE_SCHEMAS, STRING, TIMESTAMP_NTZ, make_schema
from boardwatch.sinks.streams import to_search_documents
from boardwatch.sources.brokers import (
    ROUTED_EVENT_SCHEMA,
    KafkaBroker,
    from_kafka_records,
    to_kafka_records,
)
from boardwatch.streaming.ingest import (
    EndedIngest,
    ended_stream_ingest,
    topic_replay_since,
)
from boardwatch.streaming.route import Router, route_intake_to_topics
from boardwatch.streaming.score import LiveScorer
from tests.awkward import make_message, write_table
from tests.compare import assert_same_rows

KAFKA_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9092"}
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def timestamp_at_hour(hour):
    return datetime(2024, 4, 18, hour)


def collect_message_ids(df):
    return sorted(row.message_id for row in df.collect())


@pytest.mark.parametrize(
    ("start", "taken"),
    [("earliest", [1, 2, 3, 4]), ("latest", []), ("2024-04-18T07:00+02:00", [2, 3])],
)
def test_start_position_applies_only_to_first_run(
    spark, tmp_path, options, start, taken
):
    topic_hours = [
        ("real_time", 4),
        ("real_time", 5),
        ("real_time", 1),
        ("all_games", 2),
    ]
    messages = [
        make_message(i, topic, timestamp_at_hour(hour))
        for i, (topic, hour) in enumerate(topic_hours, 1)
    ]
    write_table(tmp_path, "topic_messages", messages, "first")
    first_run_df = topic_replay_since(
        spark, str(tmp_path), replace(options, start=start)
    )
    assert collect_message_ids(first_run_df) == taken

    write_table(
        tmp_path,
        "topic_messages",
        [make_message(5, "all_games", timestamp_at_hour(0))],
        "second",
    )
    other_start = "earliest" if start == "latest" else "latest"
    second_run_df = topic_replay_since(
        spark, str(tmp_path), replace(options, start=other_start)
    )
    assert collect_message_ids(second_run_df) == [*taken, 5]


def test_consumer_reads_router_output(spark, tmp_path, options):
    payloads = [
        '{"id": "a", "type": "ended"}',
        '{"id": "b", "type": "real_time"}',
        None,
    ]
    events = [
        {"intake_id": n, "sent_at": timestamp_at_hour(n), "payload": p}
        for n, p in enumerate(payloads)
    ]
    write_table(tmp_path, "intake_events", events)
    shared_options = replace(options, topics=str(tmp_path / "topics"))
    route_intake_to_topics(spark, str(tmp_path), shared_options.for_stage("route"))
    ingested_df = ended_stream_ingest(
        spark, str(tmp_path), shared_options.for_stage("ingest")
    )
    assert_same_rows(ingested_df.select("message_id", "id"), [(0, "a")])


def test_rejects_mismatched_target_and_checkpoint(spark, empty_dir, tmp_path, options):
    ended_stream_ingest(spark, empty_dir, options)
    for field in ("target", "checkpoint"):
        mismatched_options = replace(
            options, **{field: str(tmp_path / f"other_{field}")}
        )
        with pytest.raises(ValueError, match="do not match"):
            ended_stream_ingest(spark, empty_dir, mismatched_options)


def test_connections_file_configures_broker_and_indices(spark, tmp_path, options):
    config_path = tmp_path / "connections.json"
    search_options = {"es.nodes": "search.invalid"}
    config_path.write_text(
        json.dumps(
            {
                "kafka": KAFKA_OPTIONS,
                "search": search_options,
                "indices": {"live_docs": "on"},
            }
        )
    )
    job_options = replace(options, connections=str(config_path))
    assert Router(spark, job_options).sink == KafkaBroker(KAFKA_OPTIONS)
    for job_cls, index in ((EndedIngest, "ended_docs"), (LiveScorer, "on")):
        expected = search_options | {"es.resource": index, "es.mapping.id": "doc_key"}
        assert expected.items() <= job_cls(spark, job_options).sink.options.items()


def test_kafka_start_positions():
    broker = KafkaBroker(KAFKA_OPTIONS)
    latest_options = broker.consumer_options(["all_games"], "latest")
    expected = KAFKA_OPTIONS | {"subscribe": "all_games", "startingOffsets": "latest"}
    assert expected.items() <= latest_options.items()
    timestamp_options = broker.consumer_options(
        ["real_time", "all_games"], "1970-01-01 00:00:02"
    )
    assert (timestamp_options["subscribe"], timestamp_options["startingTimestamp"]) == (
        "real_time,all_games",
        "2000",
    )
    assert "startingOffsets" not in timestamp_options


def test_events_round_trip_through_kafka_records(spark):
    routed_df = literal_table(
        spark,
        [(2**40, DST_GAP_TIMESTAMP, "all_games", '{"id":"é"}')],
        ROUTED_EVENT_SCHEMA,
    )
    kafka_df = to_kafka_records(routed_df.withColumn("arrival", F.lit(0))).withColumns(
        {
            "value": F.col("value").cast("binary"),
            "partition": F.lit(3),
            "offset": F.lit(2).cast("long"),
            "timestamp": F.timestamp_seconds(F.lit(60)),
        }
    )
    position = 2 * 2**16 + 3
    payload = '{"id":"é"}'.encode()
    internal_message = from_kafka_records(kafka_df).first()
    assert tuple(internal_message) == (
        position,
        "all_games",
        DST_GAP_TIMESTAMP,
        payload,
        2**40,
    )

    null_headers = F.lit(None).cast(kafka_df.schema["headers"].dataType)
    external_message = from_kafka_records(
        kafka_df.withColumn("headers", null_headers)
    ).first()
    assert tuple(external_message) == (
        position,
        "all_games",
        datetime(1970, 1, 1, 0, 1),
        payload,
        None,
    )


def test_game_results_share_partition_key_and_preserve_order(spark, options):
    games = [
        {"id": f"game{n % 3}", "type": "ended" * (n % 2), "n": n} for n in range(30)
    ]
    events = [
        (game["n"], DST_GAP_TIMESTAMP, json.dumps(game)) for game in reversed(games)
    ]
    routed_df = Router(spark, options).transform(
        literal_table(spark, events, TABLE_SCHEMAS["intake_events"])
    )
    results_by_key_and_task = defaultdict(list)
    for row in (
        to_kafka_records(routed_df).withColumn("task", F.spark_partition_id()).collect()
    ):
        if row.topic == "all_games":
            results_by_key_and_task[row.key, row.task].append(json.loads(row.value))
        else:
            assert row.key is None
    assert sorted(key for key, _ in results_by_key_and_task) == [
        "game0",
        "game1",
        "game2",
    ]
    for (key, _), results in results_by_key_and_task.items():
        assert results == [game for game in games[1::2] if game["id"] == key]


def test_search_documents_have_stable_key_and_iso_timestamp(spark):
    rows = [
        (1, DST_GAP_TIMESTAMP, "a"),
        (1, DST_GAP_TIMESTAMP, None),
        (2, DST_GAP_TIMESTAMP, "a"),
    ]
    replayed_df = literal_table(
        spark, rows * 2, make_schema(doc_id=LONG, created_at=TIMESTAMP_NTZ, id=STRING)
    )
    documents = to_search_documents(replayed_df).collect()
    assert len({document.doc_key for document in documents}) == len(rows)
    assert {document.created_at for document in documents} == {
        DST_GAP_TIMESTAMP.isoformat()
    }
