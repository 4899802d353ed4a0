"""Compare ratings with reference implementations in NumPy and plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest

from scorebook.operators import fixed_point
from scorebook.ratings import queries
from tests.support.compare import (
    assert_rows_equal,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def read_match_results(data_dir):
    """Yield (date, team, opponent, won) for both teams in every match with an unambiguous winner."""
    for match in read_table_rows(data_dir, "stored_matches"):
        teams = match["team_1"], match["team_2"]
        if (
            match["outcome_result"] is None
            and teams.count(match["outcome_winner"]) == 1
        ):
            for team, opponent in (teams, teams[::-1]):
                yield match["date"], (match["gender"], team), (
                    match["gender"],
                    opponent,
                ), team == match["outcome_winner"]


def parse_quarter(date_str):
    try:
        parsed_date = date.fromisoformat(
            date_str if re.fullmatch(r"\d{4}-\d\d-\d\d", date_str) else ""
        )
    except ValueError:
        return None
    return parsed_date.year, (parsed_date.month + 2) // 3


def test_elo_ratings(spark, data_dir):
    results_by_quarter = defaultdict(list)
    for match_date, *result in read_match_results(data_dir):
        results_by_quarter[parse_quarter(match_date)].append(result)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for quarter in sorted(filter(None, results_by_quarter)):
        residuals = defaultdict(list)
        for team, opponent, won in results_by_quarter[quarter]:
            residuals[team].append(
                won - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, team_residuals in residuals.items():
            ratings[team] += 64 * mean(team_residuals)
            expected.append((*team, *quarter, len(team_residuals), ratings[team]))
    assert_rows_equal(queries.team_elo_ratings(spark, data_dir), expected)


def test_team_strengths_match_exact_solution_when_high_degree_nodes_are_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(fixed_point, "LINKS_PER_SLICE", 2)
    match_results = list(read_match_results(data_dir))
    match_counts = Counter(team for _, team, _, _ in match_results)
    wins = Counter(team for _, team, _, won in match_results if won)
    teams = list(match_counts)
    coefficients = np.eye(len(teams))
    for _, team, opponent, _ in match_results:
        coefficients[teams.index(team), teams.index(opponent)] -= (
            0.5 / match_counts[team]
        )
    expected = np.linalg.solve(
        coefficients, [wins[team] / match_counts[team] for team in teams]
    )

    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.team_strengths(spark, data_dir))
    }
    assert actual == {
        team: (match_counts[team], wins[team], pytest.approx(value, rel=5e-4))
        for team, value in zip(teams, expected)
    }


def test_duel_ranks_match_pagerank(spark, data_dir):
    duels = collect_tuples(
        run_sql(
            data_dir,
            """SELECT player_out, bowler, count(*) FROM stored_innings WHERE player_out IS NOT NULL
               AND wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
               GROUP BY ALL""",
        )
    )
    index = {
        name: i for i, name in enumerate({name for duel in duels for name in duel[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for batter, bowler, count in duels:
        weights[index[bowler], index[batter]] = count
    transitions = np.where(weights.sum(axis=0) > 0, weights, 1.0)
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(index), 0.15 / len(index)),
    )

    actual = {
        name: (wickets, score)
        for name, wickets, score in collect_tuples(
            queries.player_duel_ranks(spark, data_dir)
        )
    }
    assert actual == {
        name: (weights[i].sum(), pytest.approx(expected[i], rel=4e-3))
        for name, i in index.items()
    }
    assert sum(score for _, score in actual.values()) == pytest.approx(1)
