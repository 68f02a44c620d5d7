"""Edge-case tests with hand-computed expected rows for the jobs. All game data is synthetic.

Each case yields input batches, each paired with the expected job output after that batch arrives.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from boardwatch.catalog import JOBS
from boardwatch.options import RunOptions
from boardwatch.schemas import TABLE_SCHEMAS
from tests.awkward import make_export, make_message, make_poll, write_table
from tests.compare import assert_same_rows

DAY = date(2024, 4, 18)
NEXT_DAY = date(2024, 4, 19)


def at(minutes, microseconds=0):
    return datetime(2024, 4, 18) + timedelta(minutes=minutes, microseconds=microseconds)


def live(number, sent_at, game, **fields):
    return make_message(number, "real_time", sent_at, id=game, **fields)


def ended(number, sent_at, game, **fields):
    return make_message(number, "all_games", sent_at, id=game, **fields)


def make_doc(number, created_at, game, **fields):
    return {
        "doc_id": number,
        "created_at": created_at,
        "id": game,
        "speed": "blitz",
    } | fields


def make_topic_tables(*messages):
    return {"topic_messages": messages}


def stream_player_sessions():
    """A gap of exactly 30 minutes extends a session, and a late message merges two sessions."""
    times = [at(1400), at(1430), at(1460, 1)]
    messages = [
        live(n, time, "a", white="ann", black="ann") for n, time in enumerate(times)
    ]
    yield make_topic_tables(*messages), [
        ("ann", *times[:2], 2, 1),
        ("ann", times[2], times[2], 1, 1),
    ]
    yield make_topic_tables(live(3, at(1445), "b", black="ann")), [
        ("ann", times[0], times[2], 4, 2)
    ]


def stream_live_result_join():
    """Both bounds of the two-hour join window are inclusive, even across midnight."""
    times = [at(1380, -1), at(1380), at(1500), at(1500, 1)]
    unmatched = [(n, "a", None, None, None, None, None, None) for n in range(4)]
    yield make_topic_tables(
        *[live(n, time, "a") for n, time in enumerate(times)]
    ), unmatched
    matched = [
        (n, "a", None, None, 9, "mate", None, lag) for n, lag in ((1, 7200.0), (2, 0.0))
    ]
    yield make_topic_tables(ended(9, at(1500), "a", status="mate")), [
        unmatched[0],
        *matched,
        unmatched[3],
    ]


def stream_stale_games():
    """An alert is raised only after its timeout, and retracted by a late result."""
    yield make_topic_tables(live(1, at(0), "a"), live(2, at(30), None)), []
    yield make_topic_tables(live(3, at(30, 1), None)), [("a", at(0), at(30), 1)]
    yield make_topic_tables(ended(4, at(30), "a")), []


def ended_game_collect():
    """A late poll emits the first export at or after its timestamp; an older poll is then a no-op."""
    yield {"game_exports": [make_export(n, at(n), "a") for n in (1, 5, 9)]}, []
    record = (
        "a",
        5,
        at(5),
        "blitz",
        "mate",
        "ann",
        "ann",
        1500,
        1500,
        None,
        None,
        "ended",
    )
    yield {"feed_polls": [make_poll(1, at(5), "a")]}, [record]
    yield {"feed_polls": [make_poll(2, at(-9000), "a")]}, [record]


def stream_ended_once_expiring():
    """Bad timestamps, even repeated, make no game late; the watermark catches up after an outage."""
    year_minutes, null_fields = 525_600, [None] * 8

    def make_batch(*events):
        messages = [ended(n, at(minutes), game) for n, minutes, game, _ in events]
        rows = [
            (game, n, at(minutes), *null_fields, route)
            for n, minutes, game, route in events
            if route
        ]
        return make_topic_tables(*messages), rows

    expected = []
    for events in (
        [
            (1, 0, "a", "emitted"),
            (2, year_minutes, "wrong", "emitted"),
            (3, year_minutes, "wrong", None),
        ],
        [
            (4, 900 * year_minutes, "absurd", "early"),
            (5, 1, "b", "emitted"),
            (6, 2, "a", None),
        ],
        [(7, 9000, "c", "emitted"), (8, 9001, "d", "emitted"), (9, 0, "a", "late")],
    ):
        tables, new_rows = make_batch(*events)
        expected = expected + new_rows
        yield tables, expected


def ended_emissions_replay():
    """Timestamp ties are ordered with the poll first, then the export with the lower ID."""
    polls = [make_poll(1, at(0), "a"), make_poll(2, at(5), "a")]
    exports = [
        make_export(8, at(0), "a"),
        make_export(7, at(0), "a"),
        make_export(9, at(6), "a"),
    ]
    emitted = [
        ("a", 1, 7, at(0), at(0), "mate", None),
        ("a", 2, 9, at(6), at(5), "mate", None),
    ]
    yield {"feed_polls": polls, "game_exports": exports}, emitted


def peak_concurrent_games():
    """A game that ends at midnight overlaps one that starts at midnight."""
    docs = [
        make_doc(1, at(1430), "a"),
        make_doc(2, at(1440), "a"),
        make_doc(3, at(1440), "b"),
    ]
    daily_peaks = [("blitz", DAY, 1, 1, at(1430)), ("blitz", NEXT_DAY, 2, 2, at(1440))]
    yield {"live_docs": docs}, daily_peaks


def collector_result_lag():
    polls = [make_poll(1, at(0), "a", "b"), make_poll(2, at(2), "a", "c")]
    exports = [make_export(1, at(5), "a"), make_export(2, at(1), "c")]
    yield {"feed_polls": polls, "game_exports": exports}, [
        ("blitz", DAY, 3, 2, 1, 180.0, 180.0)
    ]


def export_tracked():
    exports = [make_export(n, at(n), "a", status="started") for n in (1, 2)] + [
        make_export(3, at(0), "b")
    ]
    latest = ("a", 2, at(2), "blitz", "started", "ann", "ann", 1500, 1500, None, None)
    yield {"feed_polls": [make_poll(1, at(0), "a", "b")], "game_exports": exports}, [
        latest
    ]


def overturned_results():
    exports = [
        make_export(1, at(1), "a", winner="white"),
        make_export(2, at(2), "a", status="cheat"),
    ]
    exports += [make_export(3, at(1), "b"), make_export(4, at(2), "b")]
    yield {"game_exports": exports}, [
        ("a", "mate", "white", "cheat", None, at(1), at(2))
    ]


def prediction_flips():
    snapshots = enumerate([(0.0, 1500), (2.0, 1510), (2.0, 1510), (1.0, 1510)])
    docs = [
        make_doc(n, at(n), "a", prediction=pred, white_rating=rating)
        for n, (pred, rating) in snapshots
    ]
    yield {"live_docs": docs}, [(DAY, 3, 2, 1)]


def player_performance():
    game = {
        "white": "ann",
        "black": "bob",
        "white_rating": 9,
        "black_rating": 9,
        "winner": "white",
    }
    players = [("ann", "blitz", 1, 1.0, 0.5, 1.0), ("bob", "blitz", 1, 0.0, 0.5, -1.0)]
    yield {"ended_docs": [make_doc(1, at(0), "a", **game)]}, players


def topic_field_usage():
    common_fields = [
        "speed",
        "status",
        "white",
        "black",
        "white_rating",
        "black_rating",
    ]
    unused_fields = [("real_time", name) for name in common_fields]
    unused_fields += [
        ("all_games", name)
        for name in [*common_fields, "id", "rated", "opening_name", "winner"]
    ]
    expected = [(*field, True, 0, None, None) for field in unused_fields]
    expected += [
        ("real_time", "id", True, 2, at(1), at(2)),
        ("real_time", "x", False, 1, at(2), at(2)),
    ]
    yield make_topic_tables(live(1, at(1), "a"), live(2, at(2), "a", x=0)), expected


def saved_panel_health():
    panel_specs = enumerate([("*", "speed"), ("live*", "winner"), ("none", "speed")])
    panels = [
        dict(panel_id=n, kind="terms", index_pattern=p, field_name=f)
        for n, (p, f) in panel_specs
    ]
    expected = [
        (0, None, 1, 1, None),
        (1, None, 1, 0, "no_values"),
        (2, None, 0, 0, "no_index"),
    ]
    yield {"panel_defs": panels, "live_docs": [make_doc(1, at(0), "a")]}, expected


def stream_dashboard():
    for count in (1, 2):
        doc = make_doc(count, at(0), "a", winner="white")
        yield {"ended_docs": [doc]}, [("winners", 1, "white", count, None)]


def index_compaction():
    docs = [
        make_doc(7, at(1440, -1), "a"),
        make_doc(3, at(0), "a"),
        make_doc(5, at(1440), "a"),
    ]
    yield {"live_docs": docs}, [
        ("live_docs", DAY, 2, 3, 7),
        ("live_docs", NEXT_DAY, 1, 5, 5),
    ]


def winner_calibration():
    outcomes = {"black": 0.0, "draw": 0.0, "white": 1.0}
    games = [
        {"white_rating": "9", "black_rating": "9", "winner": winner}
        for winner in outcomes
    ]
    doc = make_doc(1, at(0), "a", white_rating=9, black_rating=9, winner="white")
    expected = [(outcome, 30, 1, 1 / 3, share) for outcome, share in outcomes.items()]
    yield {"training_games": games, "ended_docs": [doc]}, expected


def opening_move_tree():
    """A line's count includes games ending on it; its share's denominator includes pruned moves."""
    lines = enumerate(
        [("e4 e5 Nf3", "white"), (" e4  e5", None), ("e4 c5", "black"), ("e4", None)]
    )
    exports = [
        make_export(n, at(0), f"g{n}", moves=moves, winner=winner)
        for n, (moves, winner) in lines
    ]
    expected = [("e4", 1, "e4", 4, 1, 1, 2, 1.0), ("e4 e5", 2, "e5", 2, 1, 0, 1, 2 / 3)]
    yield {"game_exports": exports}, expected


def ended_game_search():
    """BM25: one of two documents with tokens matches (term frequency 2, length 3, mean length 2)."""
    names = enumerate(["GAMBIT: gambit's", "Gambits", "?"])
    games = [make_doc(n, at(0), f"g{n}", opening_name=name) for n, name in names]
    score = math.log(2) * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    yield {"ended_docs": games}, [
        ("Gambit trap", "g0", None, None, "GAMBIT: gambit's", 1, score)
    ]


CASES = {name: case for name, case in dict(globals()).items() if name in JOBS}


@pytest.mark.parametrize("name", CASES)
def test_edge_cases_match_expected_rows(spark, tmp_path, concurrently, name):
    def check_job(name):
        data_dir, job = tmp_path / name, JOBS[name]
        is_stream = job.__module__.startswith("boardwatch.streaming")
        options = [RunOptions(target=str(tmp_path / f"{name}-target"))] * is_stream
        for table in TABLE_SCHEMAS:
            write_table(data_dir, table, [], "empty")
        for batch_id, (tables, expected) in enumerate(CASES[name]()):
            for table, rows in tables.items():
                write_table(data_dir, table, rows, f"part{batch_id}")
            assert_same_rows(job(spark, str(data_dir), *options), expected, tol=1e-6)

    concurrently(check_job)
