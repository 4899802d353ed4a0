"""Test the three standard reports against hand-calculated results."""

from __future__ import annotations

import pytest

from scorebook.functions.rates import rounded_per_hundred
from scorebook.reports import batting, teams
from scorebook.tables import INNINGS, MATCHES
from tests.support.compare import assert_rows_equal
from tests.support.documents import create_df


@pytest.fixture(scope="module")
def matches(spark):
    columns = (
        "date",
        "gender",
        "team_1",
        "team_2",
        "outcome_winner",
        "outcome_result",
        "outcome_method",
    )
    rows = [
        ("2019-01-01", "male", "A", "B", "A", None, None),
        ("2019-03-01", "male", "B", "A", "A", None, "VJD"),
        ("2019-04-01", "male", "A", "B", "B", None, "D/L"),
        ("2019-05-01", "male", "A", "B", None, "tie", None),
        ("2019-12-31", "male", "A", "C", "C", None, None),
        ("2019-06-01", "female", "A", "B", None, None, None),
        ("2020-01-01", "male", "A", "B", "B", None, "DLS"),
    ]
    return create_df(
        spark, MATCHES, [dict(zip(columns, row), match_id=row[0]) for row in rows]
    )


def test_win_records(matches):
    expected = [
        (2020, "male", "B", 1, 1, 100.0),
        (2020, "male", "A", 1, 0, 0.0),
        (2019, "female", "A", 1, 0, 0.0),
        (2019, "female", "B", 1, 0, 0.0),
        (2019, "male", "C", 1, 1, 100.0),
        (2019, "male", "A", 3, 2, 66.67),
        (2019, "male", "B", 2, 0, 0.0),
    ]
    assert_rows_equal(teams.win_records(matches), expected, ordered=True)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [("female", "A", 1, 0, 0.0), ("male", "C", 1, 1, 100.0)]),
        ({"min_matches": 2}, [("male", "A", 3, 2, 66.67)]),
        ({"start": "2020-01-01", "end": "2020-12-31"}, [("male", "B", 1, 1, 100.0)]),
    ],
)
def test_best_teams(matches, options, expected):
    assert_rows_equal(teams.best_teams(matches, **options), expected, ordered=True)


def test_top_strike_rates_count_no_balls_but_not_wides(spark, matches):
    columns = (
        "match_id",
        "batter",
        "runs_batter",
        "extras_wides",
        "extras_noballs",
        "super_over",
    )
    rows = [
        ("2019-01-01", "Ada", 4, 0, None, None),
        ("2019-01-01", "Ada", 0, 5, None, None),
        ("2019-04-01", "Ada", 6, None, 1, None),
        ("2019-05-01", "Ada", 1, None, None, True),
        ("2020-01-01", "Ada", 6, None, None, None),
        ("2019-06-01", "Cat", 1, None, None, None),
        ("2019-06-01", "Bea", 0, 1, None, None),
    ]
    deliveries_df = create_df(spark, INNINGS, [dict(zip(columns, row)) for row in rows])
    expected = [("Ada", 3, 11, 366.67), ("Cat", 1, 1, 100.0), ("Bea", 0, 0, None)]
    assert_rows_equal(
        batting.top_strike_rates(deliveries_df, matches), expected, ordered=True
    )
    assert_rows_equal(
        batting.top_strike_rates(deliveries_df, matches, start="2019-06-01", count=1),
        expected[1:2],
    )


def test_exact_halves_round_away_from_zero(spark):
    cases = [
        (23, 160, 14.38),
        (-23, 160, -14.38),
        (1, 3, 33.33),
        (0, 7, 0.0),
        (5, 0, None),
        (2**62, 2**60, 400.0),
    ]
    df = spark.sql(
        f"VALUES {', '.join(str(case[:2]) for case in cases)} AS quotients(amount, attempts)"
    )
    assert_rows_equal(
        df.withColumn("rate", rounded_per_hundred("amount", "attempts")), cases
    )
