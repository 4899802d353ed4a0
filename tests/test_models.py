"""Tests for model accuracy on a time-based holdout set and for target leakage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, when

from scorebook.models import anomalies, ball_by_ball, in_play, pre_match, queries
from scorebook.models.training import predict_amount, predict_chance
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.sources.export import DataFolder
from tests.support.compare import assert_rows_equal, run_sql, collect_tuples

DATED_MATCHES_SQL = r"""(SELECT *, date < '2020' AS is_training FROM stored_matches
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL)"""
PLAYED_OUT_FILTER = (
    "overs IS NOT NULL AND outcome_result IS NULL AND outcome_method IS NULL"
)

CHASES_SQL = f"""
    SELECT DISTINCT is_training, match_id, "over",
        outcome_winner = arg_min(team, innings_id) OVER (PARTITION BY match_id) AS chaser_won
    FROM stored_innings JOIN {DATED_MATCHES_SQL} USING (match_id)
    WHERE innings_number = 2 AND {PLAYED_OUT_FILTER} AND outcome_winner IN (team_1, team_2)
        AND match_id IN (SELECT match_id FROM stored_innings WHERE innings_number = 1)"""
FIRST_INNINGS_SQL = f"""
    SELECT is_training, overs, match_id, sum(runs_total)::BIGINT AS final_runs,
        coalesce(sum(runs_total) FILTER (2 * "over"::BIGINT < overs), 0)::BIGINT AS halfway_runs
    FROM stored_innings JOIN {DATED_MATCHES_SQL} USING (match_id)
    WHERE innings_number = 1 AND {PLAYED_OUT_FILTER}
    GROUP BY is_training, overs, match_id HAVING 2 * max("over")::BIGINT >= overs"""
RESULTS_SQL = f"""
    SELECT is_training, match_id, outcome_winner = team_1 AS team_1_won FROM {DATED_MATCHES_SQL}
    WHERE outcome_result IS NULL AND (outcome_winner = team_1) <> (outcome_winner = team_2)"""
BATTERS_SQL = f"""
    SELECT is_training, batter, count(*) AS balls_faced, sum(runs_batter)::BIGINT AS runs_scored, sum(usual) AS baseline
    FROM (SELECT *, avg(runs_batter) FILTER (is_training) OVER (PARTITION BY match_type) AS usual
          FROM stored_innings JOIN {DATED_MATCHES_SQL} USING (match_id) WHERE coalesce(extras_wides, 0) <= 0)
    GROUP BY ALL"""
PROFILES_SQL = """
    SELECT batter, avg((runs_batter = 0)::INT), avg((runs_batter IN (1, 2, 3))::INT),
        avg((runs_batter = 4)::INT), avg((runs_batter = 6)::INT)
    FROM stored_innings WHERE coalesce(extras_wides, 0) <= 0 GROUP BY batter HAVING count(*) >= 100"""


def run_forecast(spark, folder, query, examples):
    """Return the training and holdout sets, with the query's last column joined to the holdout as `prediction`.

    Asserts that every holdout example has a finite prediction.
    """
    actual = query(spark, folder).toArrow()
    *example_cols, prediction_col = actual.schema.names
    examples = run_sql(folder, examples).to_pandas()
    holdout = examples[~examples.is_training]
    assert_rows_equal(
        actual.select(example_cols), holdout[example_cols].itertuples(index=False)
    )
    holdout = holdout.merge(
        actual.to_pandas().rename(columns={prediction_col: "prediction"})
    )
    assert len(holdout) and np.isfinite(holdout.prediction).all()
    return examples[examples.is_training], holdout


def test_chase_model_beats_win_rate_baseline(spark, large_dir):
    training, holdout = run_forecast(
        spark, large_dir, queries.chase_win_probability, CHASES_SQL
    )
    model_brier, baseline_brier = (
        ((pred - holdout.chaser_won) ** 2).mean()
        for pred in (holdout.prediction, training.chaser_won.mean())
    )
    assert holdout.prediction.between(0, 1).all()
    assert model_brier <= 0.75 * baseline_brier


def test_projection_beats_mean_total_baseline(spark, large_dir):
    training, holdout = run_forecast(
        spark, large_dir, queries.first_innings_projection, FIRST_INNINGS_SQL
    )
    mean_totals = holdout.overs.map(training.groupby("overs").final_runs.mean())
    model_mae, baseline_mae = (
        (pred - holdout.final_runs).abs().mean()
        for pred in (holdout.prediction, mean_totals)
    )
    assert model_mae <= 0.8 * baseline_mae


def test_winner_forecast_beats_chance_baseline(spark, large_dir):
    _, holdout = run_forecast(
        spark, large_dir, queries.match_winner_forecast, RESULTS_SQL
    )
    assert ((holdout.prediction - holdout.team_1_won) ** 2).mean() < 0.245


def test_expected_runs_beat_match_type_mean_baseline(spark, large_dir):
    _, holdout = run_forecast(spark, large_dir, queries.expected_runs, BATTERS_SQL)
    model_sse, baseline_sse = (
        ((pred - holdout.runs_scored) ** 2).sum()
        for pred in (holdout.prediction, holdout.baseline)
    )
    assert model_sse <= 0.85 * baseline_sse


@pytest.mark.parametrize(
    "query, examples",
    [
        (queries.chase_win_probability, CHASES_SQL),
        (queries.first_innings_projection, FIRST_INNINGS_SQL),
        (queries.match_winner_forecast, RESULTS_SQL),
        (queries.expected_runs, BATTERS_SQL),
    ],
    ids=["chase", "projection", "winner", "runs"],
)
def test_predictions_are_finite_for_edge_cases(spark, odd_dir, query, examples):
    run_forecast(spark, odd_dir, query, examples)


def assert_same_predictions(first, second):
    first, second = (
        {row[:-1]: row[-1] for row in collect_tuples(df)} for df in (first, second)
    )
    assert first and first == pytest.approx(second, rel=1e-6, abs=1e-9)


def with_later_winners_swapped(matches_df, start_date):
    loser_expr = (
        "CASE outcome_winner WHEN team_1 THEN team_2 WHEN team_2 THEN team_1 END"
    )
    swapped_expr = f"if(date >= '{start_date}', {loser_expr}, outcome_winner)"
    return matches_df.withColumn("outcome_winner", expr(swapped_expr))


def with_later_sixes(data, condition):
    joined_df = data.deliveries.join(
        data.matches.select("match_id", "date", "overs"), "match_id"
    )
    overrides = {
        name: expr(f"if(date >= '2020' AND {condition}, 6, {name})")
        for name in ("runs_batter", "runs_total")
    }
    return joined_df.withColumns(overrides).drop("date", "overs")


def test_chase_model_has_no_leakage_from_outcome_or_later_overs(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    perturbed_tables = with_later_sixes(
        data, "innings_number = 2 AND `over` > 5"
    ), with_later_winners_swapped(data.matches, "2020")
    assert_same_predictions(
        *(
            in_play.predict_chase_win_probability(*tables)
            .where("`over` <= 5")
            .drop("chaser_won")
            for tables in (perturbed_tables, (data.deliveries, data.matches))
        )
    )


def test_projection_has_no_leakage_from_second_half_of_innings(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    variants = data.deliveries, with_later_sixes(data, "2 * `over` >= overs")
    assert_same_predictions(
        *(
            in_play.predict_first_innings_total(df, data.matches).drop("final_runs")
            for df in variants
        )
    )


def test_expected_runs_have_no_leakage_from_holdout_runs(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    variants = data.deliveries, with_later_sixes(data, "true")
    assert_same_predictions(
        *(
            ball_by_ball.predict_expected_runs(df, data.matches).drop("runs_scored")
            for df in variants
        )
    )


def test_winner_forecast_has_no_leakage_from_same_day_results(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    same_day_df = data.matches.where("date = '2020-02-29'").select("match_id")
    variants = data.matches, with_later_winners_swapped(data.matches, "2020-02-29")
    assert_same_predictions(
        *(
            pre_match.predict_winner(matches_df, data.match_players)
            .join(same_day_df, "match_id")
            .drop("team_1_won")
            for matches_df in variants
        )
    )


def assert_nearest_neighbours(actual_df, points: dict, k: int):
    coordinates = np.array(list(points.values()))
    rows = collect_tuples(actual_df)
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in rows if name != neighbour}
    ) == len(rows)
    for name, _, neighbour, distance in rows:
        assert (
            abs(distance - np.linalg.norm(np.subtract(points[name], points[neighbour])))
            < 1e-12
        )
    expected = {
        (name, rank): distance
        for name, point in points.items()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(coordinates - point, axis=1))[1 : k + 1], 1
        )
    }
    assert {
        (name, rank): distance for name, rank, _, distance in rows
    } == pytest.approx(expected)


def test_similar_batters_are_exact_nearest_neighbours(spark, large_dir):
    profiles = {
        name: shares
        for name, *shares in collect_tuples(run_sql(large_dir, PROFILES_SQL))
    }
    assert_nearest_neighbours(queries.similar_batters(spark, large_dir), profiles, 5)


@pytest.mark.parametrize("size", [1, 4, 700])
def test_nearest_neighbours_handles_boundary_points_duplicates_and_dense_cluster(
    spark, size
):
    rng = np.random.default_rng(0)
    positions = np.vstack(
        [
            [[0, 0], [1, 1], [1, 0], [0.5, 0.5]],
            np.full((300, 2), 0.25),
            0.5 + rng.normal(0, 1e-7, (300, 2)),
            rng.random((96, 2)),
        ]
    )[:size]
    names = [f"point {i}" for i in range(size)]
    points_df = spark.createDataFrame(
        pa.table({"name": names, "x": positions[:, 0], "y": positions[:, 1]})
    )
    assert_nearest_neighbours(
        nearest_neighbours(points_df, "name", ["x", "y"], 5),
        dict(zip(names, positions)),
        5,
    )


def test_batting_style_clusters_are_compact(spark, large_dir):
    actual = queries.batting_style_clusters(spark, large_dir).toArrow()
    assert_rows_equal(
        actual.drop_columns("cluster"), collect_tuples(run_sql(large_dir, PROFILES_SQL))
    )
    shares = actual.to_pandas().filter(like="_share").to_numpy()
    clusters = actual["cluster"].to_numpy()
    points = (shares - shares.mean(axis=0)) / shares.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_rain_rule_mostly_matches_recorded_winners_and_beats_raw_total_baseline(
    spark, large_dir
):
    decided = (
        queries.rain_rule_targets(spark, large_dir)
        .where("undecided_because IS NULL")
        .toArrow()
        .to_pandas()
    )
    baseline_winners = decided.second_team.where(
        decided.second_runs > decided.first_runs, decided.first_team
    )
    assert len(decided) > 50 and decided.match_id.is_unique
    assert decided.second_resources.between(0, 1).all()
    assert decided.agrees.mean() > max(
        0.75, (baseline_winners == decided.recorded_winner).mean()
    )


def test_scoring_resources_are_monotonic_in_balls_and_wickets(spark, sample_dir):
    resources = queries.scoring_resources(spark, sample_dir).toArrow().to_pandas()
    assert set(resources.match_type) == {"ODI", "T20"}
    for _, group in resources.groupby("match_type"):
        grid = group.pivot(
            index="percent_left", columns="wickets_lost", values="resources"
        ).to_numpy()
        assert grid[-1, 0] == pytest.approx(1) and not grid[0].any()
        assert (np.diff(grid, axis=0) >= 0).all() and (np.diff(grid, axis=1) <= 0).all()


def test_injected_scoring_error_has_highest_anomaly_score(spark, large_dir):
    data = DataFolder(spark, large_dir)
    corrupted_match_id = data.deliveries.where("`over` = 45").first().match_id
    # Inject an error that rule-based checks cannot detect: record every single in one match as two runs.
    overrides = {
        name: expr(
            f"{name} + int(match_id = '{corrupted_match_id}' AND runs_batter = 1)"
        )
        for name in ("runs_batter", "runs_total")
    }
    scored = (
        anomalies.detect_anomalous_matches(
            data.deliveries.withColumns(overrides), data.matches
        )
        .toArrow()
        .to_pandas()
    )
    top_anomaly = scored.loc[scored.score.idxmax()]
    assert (top_anomaly.match_id, top_anomaly.is_unusual) == (corrupted_match_id, True)
    assert top_anomaly.signal in ("singles", "twos_and_threes")
    assert scored.is_unusual.mean() < 0.02


def test_sequence_and_player_errors_are_flagged(spark, large_dir):
    data = DataFolder(spark, large_dir)
    deliveries = (
        data.deliveries.where("innings_number = 1")
        .toArrow()
        .to_pandas()
        .sort_values("innings_id")
    )
    inliers_df = anomalies.detect_anomalous_matches(data.deliveries, data.matches)
    inliers_df = inliers_df.where("score < 3 AND deliveries BETWEEN 230 AND 260")
    bowler_match_id, dismissal_match_id, duplicate_over_match_id = (
        row.match_id for row in inliers_df.orderBy("match_id").take(3)
    )
    # Inject errors that keep all counts and totals plausible.
    first_dismissal = (
        deliveries[deliveries.match_id == dismissal_match_id]
        .dropna(subset="player_out")
        .iloc[0]
    )
    high_scoring_over = (
        deliveries[deliveries.match_id == duplicate_over_match_id]
        .query("runs_total > 1")
        .over.mode()[0]
    )
    is_after_dismissal = col("innings_id").between(
        int(first_dismissal.innings_id) + 1, int(first_dismissal.innings_id) + 12
    )
    duplicate_over_df = data.deliveries.where(
        f"match_id = '{duplicate_over_match_id}' AND innings_number = 1 AND `over` = {high_scoring_over}"
    )
    corrupted_df = data.deliveries.union(
        duplicate_over_df.withColumn("over", lit(21))
    ).withColumns(
        {
            "bowler": expr(f"if(match_id = '{bowler_match_id}', 'Tireless', bowler)"),
            "batter": when(is_after_dismissal, first_dismissal.player_out).otherwise(
                col("batter")
            ),
        }
    )
    scored_df = anomalies.detect_anomalous_matches(corrupted_df, data.matches)
    signals = dict(
        collect_tuples(scored_df.where("is_unusual").select("match_id", "signal"))
    )
    assert signals[bowler_match_id] in ("bowler_in_consecutive_overs", "busiest_bowler")
    assert (signals[dismissal_match_id], signals[duplicate_over_match_id]) == (
        "batting_after_dismissal",
        "copied_overs",
    )


def test_every_rain_rule_match_has_result_or_undecided_reason(spark, data_dir):
    actual_df = queries.rain_rule_targets(spark, data_dir)
    expected = run_sql(
        data_dir,
        "SELECT match_id, true FROM stored_matches WHERE contains(outcome_method, 'D/L')",
    )
    assert_rows_equal(
        actual_df.selectExpr("match_id", "isnull(agrees) <> isnull(undecided_because)"),
        collect_tuples(expected),
    )


@pytest.mark.parametrize(
    "predict, label", [(predict_chance, "id % 3 = 2"), (predict_amount, "id % 3")]
)
def test_model_fits_with_three_training_examples(spark, predict, label):
    examples_df = spark.range(6).withColumn("is_training", col("id") < 3)
    low, middle, high = (
        row.prediction
        for row in predict(examples_df, label, ["id % 3", "0"]).orderBy("id").collect()
    )
    assert low < middle < high
