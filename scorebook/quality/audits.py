"""Data quality audits for stored data that conforms to the schema but is logically inconsistent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    max_by,
    min_by,
    when,
)

from scorebook.documents.flatten import UNKNOWN_TEAM
from scorebook.functions.cricket import (
    EXTRA_KINDS,
    INNINGS_KEY,
    extras_of,
    is_legal_delivery,
    has_regular_result,
)
from scorebook.functions.dates import is_dated
from scorebook.functions.margins import with_margin
from scorebook.operators.groups import aggregate, skew_aware_join, with_group_totals
from scorebook.reports.innings import innings_totals
from scorebook.reports.people import rostered_names


def partial_loads(
    matches: DataFrame, deliveries: DataFrame, match_players: DataFrame
) -> DataFrame:
    """Return matches that are missing deliveries or rosters, or that have a winner after a single innings."""
    delivery_counts = aggregate(
        deliveries,
        ["match_id"],
        deliveries=count("*"),
        innings_count=count_distinct("innings_number"),
    )
    roster_counts = aggregate(
        match_players, ["match_id"], roster_players=count_distinct("player_id")
    )
    count_columns = ["deliveries", "innings_count", "roster_players"]
    problem_sql = """CASE
        WHEN deliveries = 0 AND roster_players = 0 THEN 'no_children'
        WHEN deliveries = 0 THEN 'no_deliveries'
        WHEN roster_players = 0 THEN 'no_roster'
        WHEN innings_count = 1 AND outcome_winner IS NOT NULL AND outcome_method IS NULL THEN 'one_innings' END"""
    return (
        matches.join(delivery_counts, "match_id", "left")
        .join(roster_counts, "match_id", "left")
        .fillna(0, count_columns)
        .selectExpr("match_id", f"{problem_sql} AS problem", *count_columns)
        .where("problem IS NOT NULL")
    )


def find_inconsistent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and violated rule: mismatched totals, negative runs or a dismissed player not batting."""
    extras = [extras_of(kind) for kind in EXTRA_KINDS]
    rules = {
        "total_mismatch": expr("runs_total <> bigint(runs_batter) + runs_extras"),
        "extras_mismatch": col("runs_extras") != sum(extras),
        "negative_runs": least("runs_batter", "runs_extras", "runs_total", *extras) < 0,
        "unknown_player_out": expr("player_out NOT IN (batter, non_striker)"),
    }
    return _find_rule_violations(deliveries, rules).select(
        "innings_id", "rule", "match_id"
    )


def find_inconsistent_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match and violated rule. Each of these violations silently distorts the win records."""
    rules = {
        "unusable_date": ~is_dated(),
        "no_opponent": col("team_2").isin(col("team_1"), UNKNOWN_TEAM),
        "winner_not_playing": expr("outcome_winner NOT IN (team_1, team_2)"),
        "toss_winner_not_playing": expr("toss_winner NOT IN (team_1, team_2)"),
        "no_outcome": expr("outcome_winner IS NULL AND outcome_result IS NULL"),
        "two_outcomes": expr(
            "outcome_winner IS NOT NULL AND outcome_result IS NOT NULL"
        ),
    }
    return _find_rule_violations(matches, rules).select("match_id", "rule")


def _find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per `rule` it violates. Valid rows are filtered out before the explode."""
    violations = [when(condition, rule) for rule, condition in rules.items()]
    invalid = df.where(coalesce(*violations).isNotNull())
    return invalid.withColumn("rule", explode(array(*violations))).where(
        "rule IS NOT NULL"
    )


def spelling_variants(matches: DataFrame) -> DataFrame:
    """Return values that differ from the most common spelling only in case or whitespace, which splits report groups."""
    unpivoted = matches.selectExpr(
        """stack(7, 'team', team_1, 'team', team_2, 'gender', gender, 'match_type', match_type, 'venue', venue,
                 'event_name', event_name, 'toss_decision', toss_decision) AS (field, spelling)"""
    )
    spelling_counts = aggregate(
        unpivoted.where("spelling IS NOT NULL"), ["field", "spelling"], uses=count("*")
    )
    variant_groups = with_group_totals(
        spelling_counts.withColumn(
            "plain", expr(r"lower(regexp_replace(spelling, r'\s', ''))")
        ),
        ["field", "plain"],
        usual_spelling=expr("min_by(spelling, struct(-uses, spelling))"),
        usual_uses=F.max("uses"),
    )
    return variant_groups.where("spelling <> usual_spelling").drop("plain")


def find_irregular_overs(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return overs with a duplicated over number, too many legal balls, or too few without ending the innings."""
    # A bitmap of ball numbers detects duplicates without shuffling every delivery, as count distinct would.
    # Ball numbers of 64 and above use additional 64-bit words.
    word_stats = aggregate(
        deliveries,
        [*INNINGS_KEY, "over", expr("shiftright(ball, 6) AS word")],
        repeats=expr("count(*) > bit_count(bit_or(shiftleft(1L, ball & 63)))"),
        legal_balls=count_if(is_legal_delivery()),
    )
    overs = aggregate(
        word_stats,
        [*INNINGS_KEY, "over"],
        repeats=bool_or("repeats"),
        legal_balls=F.sum("legal_balls"),
    )
    innings = aggregate(deliveries, INNINGS_KEY, last_over=F.max("over")).join(
        matches.selectExpr("match_id", "balls_per_over AS expected_balls"), "match_id"
    )
    problem_sql = """CASE
        WHEN repeats THEN 'repeated'
        WHEN legal_balls > expected_balls THEN 'long'
        WHEN legal_balls < expected_balls AND `over` < last_over THEN 'short' END"""
    return (
        skew_aware_join(overs, innings, INNINGS_KEY)
        .selectExpr(
            *INNINGS_KEY,
            "`over`",
            "legal_balls",
            "expected_balls",
            f"{problem_sql} AS problem",
        )
        .where("problem IS NOT NULL")
    )


def reconcile_match_results(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile the recorded winner and run margin of each two-innings match against its deliveries."""
    scores = aggregate(
        innings_totals(deliveries),
        ["match_id"],
        two_innings=expr("min(innings_number) = 1 AND max(innings_number) = 2"),
        first_runs=min_by("runs", "innings_number"),
        second_runs=max_by("runs", "innings_number"),
        higher_scorer=max_by("team", "runs"),
    ).where("two_innings")
    verdict_sql = """CASE
        WHEN NOT derived_winner <=> outcome_winner THEN 'wrong_winner'
        WHEN first_runs > second_runs AND NOT margin_runs <=> first_runs - second_runs THEN 'wrong_margin'
        ELSE 'ok' END"""
    return (
        with_margin(
            matches.where(has_regular_result() & col("outcome_winner").isNotNull())
        )
        .join(scores, "match_id")
        .withColumn(
            "derived_winner", expr("if(first_runs <> second_runs, higher_scorer, NULL)")
        )
        .selectExpr(
            "match_id",
            "first_runs",
            "second_runs",
            "derived_winner",
            f"{verdict_sql} AS verdict",
        )
    )


def find_unresolved_names(
    deliveries: DataFrame, match_players: DataFrame, players: DataFrame
) -> DataFrame:
    """Return names in each match's deliveries that resolve to zero or multiple players on its roster."""
    delivery_names = deliveries.selectExpr(
        "match_id",
        "explode(array_distinct(array(batter, bowler, non_striker))) AS name",
    )
    candidate_counts = aggregate(
        rostered_names(match_players, players),
        ["match_id", col("player_name").alias("name")],
        candidates=count_distinct("player_id"),
    )
    return (
        aggregate(delivery_names, ["match_id", "name"], deliveries=count("*"))
        .join(candidate_counts, ["match_id", "name"], "left")
        .selectExpr(
            "match_id", "name", "coalesce(candidates, 0) AS candidates", "deliveries"
        )
        .where("candidates <> 1")
    )
