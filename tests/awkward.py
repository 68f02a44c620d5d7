"""A small edge-case dataset covering every table.

All names, games and malformed payloads are synthetic. The data is skewed: one player and one game
account for a third of the rows. Timestamps include ties, boundary values for the jobs, and times
in a daylight saving gap. Every nullable field contains some nulls.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from boardwatch.schemas import RATINGS, TABLE_SCHEMAS

HOT_PLAYER = "Marathon"
HOT_GAME = "hotGame1"

# The full-width letter sorts before the chess symbol by code point, but after it in UTF-16.
PLAYERS = ["ann", "Ann", "ann ", "", "Other", "Ｚed", "\U0001fa00", "Zoë", 'a "b", c\\']
PLAYERS += [f"player{i}" for i in range(14)]
OPENINGS = ["", "Plain", "Plain ", ": Bare", "Café: A", "Café: A"]
OPENINGS += ['Said "So": B, C', "Two\r\nLines"]
OPENINGS += [f"Family {i % 3}: Line {i}" for i in range(6)]
WINNERS = (
    ["white", "black"] * 14
    + ["draw", "White", "black ", "", "Other"]
    + list("abcdefghijklm")
)
STATUSES = ["mate", "resign", "created", "Started", "draw"]

INDEX_START = datetime(2024, 3, 10, 2)
TOPIC_START = datetime(2024, 4, 17, 22)


def write_table(
    data_dir: Path, name: str, rows: Iterable[dict], part: str | None = None
) -> None:
    """Write a Parquet table as one file or as a `part` in a directory. Missing fields are null."""
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path = path / f"{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def delete_last_commits(target: str) -> None:
    """Delete each query's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(target).rglob("commits"):
        latest = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
        for file in [latest, *commits_dir.glob(f".{latest.name}.crc")]:
            file.unlink()


def make_message(message_id: int, topic: str, sent_at: datetime, **fields) -> dict:
    payload = json.dumps(fields).encode()
    return {
        "message_id": message_id,
        "topic": topic,
        "sent_at": sent_at,
        "payload": payload,
    }


def make_poll(poll_id: int, polled_at: datetime, *game_ids: str) -> dict:
    """Build a successful blitz channel poll listing the given games as in progress."""
    body = "\n".join(
        json.dumps({"id": game_id, "status": "started"}) for game_id in game_ids
    )
    metadata = {"run_id": 1, "channel": "blitz", "http_status": 200}
    return {"poll_id": poll_id, "polled_at": polled_at, "body": body} | metadata


def make_export(export_id: int, exported_at: datetime, game_id: str, **fields) -> dict:
    """Build a complete export record, defaulting to a finished game."""
    side = {"user": {"name": "ann"}, "rating": 1500}
    game = {
        "speed": "blitz",
        "status": "mate",
        "players": {"white": side, "black": side},
    }
    return (
        {"export_id": export_id, "exported_at": exported_at, "id": game_id}
        | game
        | fields
    )


def get_latest_games(ended_docs: Iterable[dict]) -> list[dict]:
    """Return the latest record for each game by `doc_id`, with an added `outcome` field."""
    latest = {
        doc["id"]: doc for doc in sorted(ended_docs, key=lambda doc: doc["doc_id"])
    }
    return [
        doc
        | {"outcome": doc["winner"] if doc["winner"] in ("white", "black") else "draw"}
        for game_id, doc in latest.items()
        if game_id is not None
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLE_SCHEMAS}


def _make_moves(index: int) -> str | None:
    """Build move sequences that diverge at varying depths, some with extra whitespace."""
    moves = ["e4", "E4", "Nf3"][index % 3 :] + ["Kf1", "Kf8"] * (index % 8 * 4)
    moves += [f"a{index % 7}", f"b{index}"][: index % 5]
    return [None, "", f" {'  '.join(moves)} ", *[" ".join(moves)] * 8][index % 11]


class _EdgeCaseGenerator(random.Random):
    def feed_polls(self) -> list[dict]:
        def make_body():
            lines = [
                self._spoiled(self._nested(), 0.25) for _ in range(self.randrange(9))
            ]
            text = self.choice(["\n", "\r\n", "\n \t\n"]).join(
                filter(None, lines + lines[:1])
            )
            return self.choice([text] * 8 + [None, "", " \r\n"])

        return [
            {
                "poll_id": 2**33 - i,
                "run_id": self.choice([1, 1, 2]),
                "channel": self.choice(["blitz", "rapid"]),
                "polled_at": self._moment(INDEX_START, [0]),
                "http_status": self.choice([200] * 7 + [429, 502]),
                "body": make_body(),
            }
            for i in range(70)
        ]

    def game_exports(self) -> list[dict]:
        rows = [
            {
                "export_id": i,
                "exported_at": self._moment(INDEX_START, [0]),
                **self._nested(),
            }
            | {"moves": _make_moves(i)}
            for i in range(220)
        ]
        return rows + self.choices(rows, k=30)

    def intake_events(self) -> list[dict]:
        rows = [
            {
                "intake_id": i,
                "sent_at": self._moment(TOPIC_START, [0]),
                "payload": self._spoiled(self._record(self.random() < 0.6), 0.3),
            }
            for i in range(150)
        ]
        return rows + self.choices(rows, k=20)

    def topic_messages(self) -> list[dict]:
        rows = []
        for i in range(520):
            is_live = self.random() < 0.7
            record = self._record(is_live != (self.random() < 0.05))
            if is_live and self.random() < 0.3:
                record["id"] = f"unfinished{self.randrange(12)}"
            text = self._spoiled(record, 0.2)
            encoded = None if text is None else text.encode()
            topics = ["real_time" if is_live else "all_games"] * 30 + ["stray"]
            day_offsets = [i // 130] * 12 + [0, -39]
            rows.append(
                {
                    "message_id": 2**40 + 3 * i,
                    "topic": self.choice(topics),
                    "sent_at": self._moment(TOPIC_START, day_offsets),
                    "payload": b"\x16\xff{}" if i % 97 == 0 else encoded,
                }
            )
        return rows

    def ended_docs(self) -> list[dict]:
        return [self._document(i) | self._game() for i in range(420)]

    def live_docs(self) -> list[dict]:
        predictions = [0.0, 1.0, 2.0, 2.0, 3.0, -1.0, 0.5, float("nan"), None]
        rows = [self._document(0) | self._game() for _ in range(450)]
        return [
            row | {"doc_id": i, "prediction": self.choice(predictions)}
            for i, row in enumerate(rows + self.choices(rows[:10], k=60))
        ]

    def training_games(self) -> list[dict]:
        dirty_ratings = [
            "1500?",
            "0987",
            "10000",
            " 2350",
            "0",
            "２０００",
            "\U0001d7d0",
            "1500\n",
            "",
            None,
        ]
        rows = []
        for _ in range(600):
            white = self.randrange(950, 2100, 10)
            black = self.randrange(950, 2100, 10)
            advantage = white - black + self.gauss(0, 350)
            leader = "white" if advantage > 0 else "black"
            winner = leader if abs(advantage) > 70 else self.choice(["draw", None])
            rows.append(
                self._game()
                | {
                    "white_rating": self.choice([str(white)] * 90 + dirty_ratings),
                    "black_rating": self.choice([str(black)] * 90 + dirty_ratings),
                    "winner": self.choice([winner] * 30 + ["White", "1/2-1/2"]),
                }
            )
        return rows + rows[:1] * 100

    def training_files(self) -> list[dict]:
        contents = [
            None,
            "",
            "id,winner",
            "﻿id,winner\r\na,white\r\n\r\nb,\r\nc",
            '\n\n,"winner",id,id,opening_name\n1,"",x,y,"A, ""B"""\n2, draw ,"z",,,extra\n \n',
            "white_rating,black_rating,ID\n0987,n/a,q\n0987,n/a,q\n,,\n",
            'id,opening_name\nlong,"' + 'ab"",' * 20_000 + '"\n',
        ]
        return [
            {"file_id": i, "file_name": "same.csv", "content": content}
            for i, content in enumerate(contents + contents[3:5])
        ]

    def panel_defs(self) -> list[dict]:
        patterns = ["*", "*_docs", "live*", "ended_docs", "e*d*s"]
        patterns += ["live.docs", "%", "live_doc_", None]
        fields = [
            "id",
            "speed",
            "status",
            "white",
            "opening_name",
            "winner",
            "clock",
            None,
        ]
        terms = [
            {
                "kind": "terms",
                "field_name": self.choice(fields),
                "max_terms": self.choice([None, 0, 1, 3, 50, 2**31 - 1]),
                "other_bucket": self.choice([True, True, False, None]),
                "missing_bucket": self.choice([True, True, False, None]),
            }
            for _ in range(36)
        ]
        histograms = [
            {"kind": "histogram", "field_name": field, "bin_width": width}
            for field in (*RATINGS, "speed")
            for width in (None, -5, 1, 75, 2**31 - 1)
        ]
        return [
            panel | {"panel_id": i, "index_pattern": patterns[i % len(patterns)]}
            for i, panel in enumerate([*terms, *histograms, {"kind": "map"}])
        ]

    def _moment(self, start: datetime, day_offsets: Sequence[int]) -> datetime:
        minutes = self.randrange(0, 300, 10)
        micros = self.choice([0, 0, 0, 1])
        return start + timedelta(
            self.choice(day_offsets), minutes=minutes, microseconds=micros
        )

    def _document(self, index: int) -> dict:
        created_at = self._moment(INDEX_START - timedelta(hours=2), [0, 0, 1, 2, 9, 30])
        return {"doc_id": 2**35 + index, "created_at": created_at}

    def _game(self) -> dict:
        def sample_rating():
            return self.choice(
                [self.randrange(950, 2100, 10)] * 30 + [0, -30, 987, 10_500]
            )

        game = {
            "id": self.choice(
                [HOT_GAME, *[f"game{self.randrange(160)}"] * 2] * 20 + [""]
            ),
            "speed": self.choice(["blitz", "blitz", "rapid", "Blitz", ""]),
            "status": self.choice(STATUSES),
            "white": self.choice([HOT_PLAYER, *self.choices(PLAYERS, k=2)]),
            "black": self.choice([HOT_PLAYER, *self.choices(PLAYERS, k=4)]),
            "white_rating": sample_rating(),
            "black_rating": sample_rating(),
            "opening_name": self.choice(OPENINGS),
            "winner": self.choice(WINNERS),
        }
        return {
            name: None if self.random() < 0.05 else value
            for name, value in game.items()
        }

    def _nested(self) -> dict:
        game = self._game()
        players = {
            side: {
                "user": {"name": game[side]} if game[side] else None,
                "rating": game[f"{side}_rating"],
            }
            for side in ("white", "black")
        }
        return {
            "id": game["id"],
            "speed": game["speed"],
            "status": self.choice(["started", game["status"]]),
            "players": self.choice([players] * 20 + [None]),
            "opening": self.choice([{"name": game["opening_name"]}, None]),
            "winner": game["winner"],
        }

    def _record(self, is_live: bool) -> dict:
        game = self._game()
        if is_live:
            return game | {"status": "started", "opening_name": "", "type": "real_time"}
        return game | {"type": self.choice(["ended"] * 9 + ["ENDED", "ended "])}

    def _spoiled(self, record: dict, corruption_rate: float) -> str | None:
        """Serialize the record to JSON, corrupting it with probability `corruption_rate`."""
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        if self.random() >= corruption_rate:
            return text
        overrides = [
            {"id": 12},
            {"speed": True},
            {"white_rating": "2500"},
            {"black_rating": 2500.0},
            {"white_rating": 2**31},
            {"rated": "true"},
            {"rated": False},
            {"players": "nobody"},
            {"players": {"white": {"user": {"name": 5}, "rating": "7"}, "black": []}},
            {"debug": {"id": "inner", "type": "ended", "list": [1, "]"]}},
        ]
        malformed = [None, "", "null", "7", "not json"]
        malformed += [text[:-9], f"[{text}]", text + text, f"{text}]"]
        return self.choice(
            malformed + [json.dumps(record | fields) for fields in overrides]
        )
