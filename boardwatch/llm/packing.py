"""Pack documents into fixed-capacity training sequences without unnecessary splits.

Run `split_into_pieces`, `assign_pieces_to_sequences` and `assemble_sequences` in that order. Token
ids are stored as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.arrays import concat_ranges, split_text_batches, to_binary_array
from boardwatch.llm.packing_plan import PackingPattern, plan_sequences
from boardwatch.llm.tables import BATCH_BYTES, select_ids_and_texts
from boardwatch.llm.tokens import Tokenizer
from boardwatch.operators.literals import literal_table
from boardwatch.schemas import LONG, make_schema
from boardwatch.session import get_shuffle_partitions, materialize_as_parquet

# A slot assigns a rank range of same-length pieces to one pattern, `times` pieces per sequence.
_SLOT_SCHEMA = make_schema(
    length=LONG,
    first_rank=LONG,
    last_rank=LONG,
    times=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)
_PIECES_PER_SALT = 20_000


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Tokenize the documents, splitting only those that exceed `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (the token offset in the document), `length` and
    `ids`. A null or empty text yields one piece containing only the end token. Every row counts as
    a document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids.astype("<u4"), piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_ids_and_texts(docs).mapInArrow(tokenize_and_split, schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing pieces contiguously from 0.

    One plan is built for the whole corpus from the `length` histogram, which has at most `capacity`
    rows. Pieces of each length are then ranked and matched to slots by rank. The ranking is salted
    to avoid skew from common lengths.

    Pieces of equal length are interchangeable and are ordered by row hash, so the result does not
    depend on input order. Duplicate rows are each assigned a position. Other columns pass through,
    except that an existing `sequence_id` or `offset` is replaced. Empty input returns no rows.

    Raises:
        ValueError: If a length is null or not between 1 and `capacity`.
    """
    df = materialize_as_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    slots = literal_table(
        df.sparkSession, _iter_slots(plan_sequences(counts, capacity)), _SLOT_SCHEMA
    )

    min_salts = max(counts.values(), default=0) // _PIECES_PER_SALT
    num_salts = max(min_salts, get_shuffle_partitions(df.sparkSession))
    salted = df.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
    ).withColumn("salt", F.pmod("draw", F.lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    base_ranks = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("base", running_count - F.col("count"))
    )
    rank_in_salt = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw")) - 1
    )
    ranked = salted.join(base_ranks, ["length", "salt"]).withColumn(
        "rank", F.col("base") + rank_in_salt
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .select(
            "row.*",
            F.expr("first_sequence + turn div times").alias("sequence_id"),
            F.expr("first_offset + turn % times * length").alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return `sequence_id`, `length`, `ids` and the pieces' `doc_ids` and `offsets` per sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    assigned_counts, sequence_id = Counter(), 0
    for piece_counts, repeats in patterns:
        offset = 0
        for length, per_sequence in sorted(piece_counts.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * repeats
            yield length, first_rank, assigned_counts[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += repeats
