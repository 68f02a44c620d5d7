"""Test the graph jobs against pure-Python reference implementations on the same games."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from boardwatch.catalog import JOBS
from boardwatch.session import step_tables
from tests.awkward import HOT_PLAYER, get_latest_games, write_table
from tests.compare import assert_same_rows


def filter_two_player_games(games):
    return [
        g
        for g in games
        if None not in (g["white"], g["black"]) and g["white"] != g["black"]
    ]


def get_loser_winner_pairs(games):
    """Return a (loser, winner) pair for each decisive game."""
    opposite_side = {"white": "black", "black": "white"}
    decisive_games = [
        game
        for game in filter_two_player_games(games)
        if game["winner"] in opposite_side
    ]
    return [
        (game[opposite_side[game["winner"]]], game[game["winner"]])
        for game in decisive_games
    ]


def strengths(games):
    opponents, points = defaultdict(list), Counter()
    for game in filter_two_player_games(games):
        for side, opposite_side in (("white", "black"), ("black", "white")):
            opponents[game[side]].append(game[opposite_side])
            points[game[side]] += {side: 1.0, opposite_side: 0.0, "draw": 0.5}[
                game["outcome"]
            ]
    estimates = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        estimates = {
            player: (points[player] + 1)
            / (
                2 / (strength + 1)
                + sum(
                    1 / (strength + estimates[opponent])
                    for opponent in opponents[player]
                )
            )
            for player, strength in estimates.items()
        }
    return [
        (player, len(opponents[player]), points[player], estimates[player])
        for player in estimates
    ]


def ranks(games):
    edges = get_loser_winner_pairs(games)
    losses = Counter(loser for loser, _ in edges)
    wins = Counter(winner for _, winner in edges)
    players = losses.keys() | wins.keys()
    pagerank = {player: 1 / len(players) for player in players}
    for _ in range(20):
        contributions = Counter()
        for loser, winner in edges:
            contributions[winner] += pagerank[loser] / losses[loser]
        dangling_mass = sum(
            pagerank[player] for player in players if not losses[player]
        )
        pagerank = {
            p: (0.15 + 0.85 * dangling_mass) / len(players) + 0.85 * contributions[p]
            for p in players
        }
    return [
        (player, wins[player], losses[player], pagerank[player]) for player in players
    ]


def pools(games):
    components = {
        game[side]: {game[side]} for game in games for side in ("white", "black")
    }
    for game in filter_two_player_games(games):
        merged = components[game["white"]] | components[game["black"]]
        components.update(dict.fromkeys(merged, merged))
    return [
        (player, min(components[player]), len(components[player]))
        for player in components
        if player is not None
    ]


def chains(games):
    edges = get_loser_winner_pairs(games)
    wins = Counter(winner for _, winner in edges)
    frontier = {
        player: (0, None) for player in sorted(wins, key=lambda p: (-wins[p], p))[:1]
    }
    visited = {}
    while frontier:
        visited |= frontier
        frontier = {
            winner: (frontier[loser][0] + 1, loser)
            for loser, winner in sorted(edges, reverse=True)
            if loser in frontier and winner not in visited
        }
    players = {player for edge in edges for player in edge}
    return [(player, *visited.get(player, (None, None))) for player in players]


REFERENCE_IMPLEMENTATIONS = {
    "player_strength_fit": strengths,
    "player_win_rank": ranks,
    "opponent_components": pools,
    "win_chain_distance": chains,
}


@pytest.fixture(scope="module")
def documents(awkward):
    """Extend the edge-case games with a long attached win chain, a cycle and two isolated players."""
    chain = [HOT_PLAYER, *[f"link{(7 * i) % 20}" for i in range(20)]]
    edges = [*pairwise(chain), *pairwise("xyzx"), ("alone", "alone"), (None, "unmet")]
    return awkward["ended_docs"] + [
        {"doc_id": doc_id, "created_at": datetime(2024, 3, 4), "id": f"more{doc_id}"}
        | {"white": loser, "black": winner, "winner": "black"}
        for doc_id, (loser, winner) in enumerate(edges)
    ]


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_implementation(
    spark, strained, documents, tmp_path, concurrently, name, salted
):
    write_table(tmp_path, "ended_docs", documents)

    def check(name, salted):
        result_df = JOBS[name](strained if salted else spark, str(tmp_path))
        assert_same_rows(
            result_df, REFERENCE_IMPLEMENTATIONS[name](get_latest_games(documents))
        )

    concurrently(check)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_empty_input_returns_no_rows(spark, empty_dir, concurrently, name):
    concurrently(lambda name: assert_same_rows(JOBS[name](spark, empty_dir), []))


@pytest.mark.parametrize("name", ["player_strength_fit", "player_win_rank"])
def test_iterations_do_not_use_broadcast_joins(
    spark, documents, tmp_path, monkeypatch, capsys, name
):
    def step_tables_with_explain(spark):
        materialize = step_tables(spark)
        return lambda df: df.explain() or materialize(df)

    write_table(tmp_path, "ended_docs", documents)
    monkeypatch.setattr(
        "boardwatch.operators.graph.step_tables", step_tables_with_explain
    )
    JOBS[name](spark, str(tmp_path), steps=2)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
