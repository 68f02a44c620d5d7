"""Conversion of game server exports to wire-format records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.wire import (
    WIRE_FIELDS,
    flatten_games,
    record_to_json,
    to_records,
)
from boardwatch.options import RunOptions
from boardwatch.session import cut_lineage
from boardwatch.sinks.tables import PublishedTable
from boardwatch.sources.tables import read_table


def export_envelopes_json(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Flatten exports into wire-format records and write them to `envelopes` as JSON lines.

    Exports with a null ID or status are dropped, since they cannot be keyed or routed.
    """
    exports_df = read_table(spark, data_dir, "game_exports")
    valid_df = exports_df.filter(F.col("id").isNotNull() & F.col("status").isNotNull())
    records_df = (
        to_records(flatten_games(valid_df)).select("export_id", *WIRE_FIELDS).distinct()
    )
    envelopes_df = cut_lineage(records_df).withColumn("payload", record_to_json())
    target_table = PublishedTable(spark, f"{options.folder(spark)}/envelopes")
    target_table.replace(envelopes_df.select("payload").write.text)
    return envelopes_df
