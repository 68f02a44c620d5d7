"""Test that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from boardwatch.plans import estimates
from tests.compare import fetch_sql_rows

BOTH_INDICES = "(FROM ended_docs UNION ALL BY NAME FROM live_docs)"


@pytest.fixture(params=["given_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(tuple(counts), rel=0.05, abs=2)


def test_daily_distinct(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT created_at::DATE, speed, count(*), count(DISTINCT id),
                  list_unique(list(white) || list(black))
           FROM live_docs GROUP BY ALL""",
    )
    rows = estimates.approx_daily_distinct(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in rows} == {
        row[:3]: approx_counts(row[3:]) for row in exact
    }


def test_rolling_players(spark, data_dir):
    players_by_day = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT created_at::DATE, list(white) || list(black) FROM ended_docs GROUP BY ALL",
        )
    )

    def count_distinct_players(end_day, days):
        in_window = [
            names
            for day, names in players_by_day.items()
            if 0 <= (end_day - day).days < days
        ]
        return len(set().union(*in_window) - {None})

    rows = estimates.approx_rolling_players(spark, data_dir).collect()
    expected = {
        day: approx_counts(count_distinct_players(day, days) for days in (1, 7, 28))
        for day in players_by_day
    }
    assert {row.day: row[1:] for row in rows} == expected


def test_rating_quantiles(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT speed, side, list(rating)
            FROM (SELECT speed, unnest(['white', 'black']) AS side,
                         unnest([white_rating, black_rating]) AS rating FROM {BOTH_INDICES})
            WHERE rating > 0 GROUP BY ALL""",
    )
    ratings = {(speed, side): values for speed, side, values in groups}
    rows = estimates.approx_rating_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (*key, p) for key in ratings for p in estimates.PERCENTS
    }
    for row in rows:
        values, quantile = ratings[row.speed, row.side], row.percent / 100
        assert row.ratings == len(values) and row.rating in values
        assert (
            sum(value < row.rating for value in values)
            <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= row.rating for value in values)
            >= (quantile - 0.005) * len(values) - 1
        )


def assert_frequent_terms(spark, data_dir):
    counts = defaultdict(dict)
    for field, term, count in fetch_sql_rows(
        data_dir,
        f"""SELECT field, term, count(*)
            FROM (SELECT unnest(['player', 'player', 'game', 'opening']) AS field,
                         unnest([white, black, id, opening_name]) AS term FROM {BOTH_INDICES})
            WHERE term IS NOT NULL GROUP BY ALL""",
    ):
        counts[field][term] = count
    rows = estimates.approx_frequent_terms(spark, data_dir).collect()
    for row in rows:
        true_count = counts[row.field_name][row.term]
        assert true_count >= row.total / 1000 >= abs(row.estimate - true_count)
    for field, terms in counts.items():
        total = sum(terms.values())
        frequent = {
            (field, term, total) for term, count in terms.items() if count > total / 500
        }
        assert frequent <= {(row.field_name, row.term, row.total) for row in rows}


def test_frequent_terms(spark, data_dir):
    assert_frequent_terms(spark, data_dir)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    term_expr = (
        "string(CASE WHEN id % 490 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END)"
    )
    columns = [
        f"{term_expr} AS {column}"
        for column in ("id", "white", "black", "opening_name")
    ]
    docs_df = spark.range(150_000).selectExpr(*columns)
    docs_df.write.parquet(str(tmp_path / "ended_docs.parquet"))
    docs_df.drop("opening_name").write.parquet(str(tmp_path / "live_docs.parquet"))
    assert_frequent_terms(spark, str(tmp_path))
