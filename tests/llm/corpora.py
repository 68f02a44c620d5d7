"""Small test corpora. All words, notices and vectors are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names used by the operators themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    """row block bucket node component size count line lines removed numbers first least
    known_id text_hash n_words n_removed kept probability cell draw topic n_tokens piece start
    length ids offset rank salt tie ngrams is_good label score copies dimension part
    before""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words\n",
    "ÉTÉ e\u0301te\u0301\u00a0nbsp \u2028 İstanbul ΟΔΟΣ J\u030c \u0301x 🙂\x00zero\x1cunit",
    "it's <|endoftext|> and <|ENDOFTEXT|>12 3",
    "x" * 3_000,
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [*_library(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


class TextGenerator(random.Random):
    """Generate synthetic words, texts and near-duplicates."""

    def words(self, count: int) -> list[str]:
        syllables = [
            "ka",
            "lo",
            "mi",
            "ren",
            "sut",
            "é",
            "tho",
            "wa",
            "ing",
            "ber",
            "ux",
            "pol",
        ]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 5))) for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def varied(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for position in self.sample(range(len(words)), num_edits):
            words[position] = self.text(1)
        return " ".join(words)

    def numbered(self, values: list) -> list[tuple]:
        """Pair values with unique random IDs, some negative and some outside the 32-bit range."""
        ids = self.sample(range(-len(values), 4 * len(values)), len(values))
        return [(base_id * 2**31, value) for base_id, value in zip(ids, values)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and all `CONFLICTING_COLUMNS`."""
    return _table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], dtype=pa.float64()
) -> DataFrame:
    return _table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(dtype))


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    return spark.createDataFrame(table).coalesce(3).withColumns(conflicting_columns)
