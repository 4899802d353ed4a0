"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from scorebook.reports import queries
from tests.support.compare import run_sql, collect_tuples

INNINGS_MATCHES_JOIN = "stored_innings JOIN stored_matches USING (match_id)"


@pytest.fixture(params=["large", "odd"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT gender, season, count(*), count(DISTINCT batter), count(DISTINCT bowler),
                count(DISTINCT (batter, bowler))
            FROM {INNINGS_MATCHES_JOIN} GROUP BY gender, ROLLUP (season)""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_distinct_players(spark, folder))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in collect_tuples(exact)
    }


def test_score_quantiles_are_within_rank_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT gender, match_type, list(score ORDER BY score) FROM (
                SELECT gender, match_type, match_id, innings_number, batter, sum(runs_batter)::BIGINT AS score
                FROM {INNINGS_MATCHES_JOIN} WHERE super_over IS NOT TRUE GROUP BY ALL)
            GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_score_quantiles(spark, folder))
    }
    assert len(estimates) == exact.num_rows
    for gender, match_type, scores in collect_tuples(exact):
        count, *quantiles = estimates[gender, match_type]
        assert count == len(scores) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.75, 0.9, 0.99), quantiles):
            tolerance = 0.005 * count + 1
            assert quantile in scores
            assert (
                bisect_left(scores, quantile) + 1 - tolerance
                <= probability * count
                <= bisect_right(scores, quantile) + tolerance
            )


def test_busiest_batters_include_all_heavy_hitters_and_exclude_rare_names(
    spark, folder
):
    exact = dict(
        collect_tuples(
            run_sql(folder, "SELECT batter, count(*) FROM stored_innings GROUP BY ALL")
        )
    )
    total = sum(exact.values())
    estimates = dict(collect_tuples(queries.approx_busiest_batters(spark, folder)))
    assert (
        estimates.keys()
        >= {name for name, count in exact.items() if count >= 0.002 * total}
        != set()
    )
    for name, estimate in estimates.items():
        assert exact[name] >= 0.001 * total >= abs(estimate - exact[name])
