"""Entry points for reports. `data_dir` is a warehouse location or a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions.dates import REPORT_END, REPORT_START
from scorebook.reports import (
    batting,
    bowling,
    estimates,
    innings,
    people,
    scoring,
    teams,
)
from scorebook.reports.overview import SEASON_OVERVIEW_SQL
from scorebook.sources.export import open_tables


def team_win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's matches, wins and win percentage by year and gender."""
    return teams.win_records(open_tables(spark, data_dir).matches)


def best_team_per_gender(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Return the team with the highest win rate per gender in a period (2019 by default)."""
    return teams.best_teams(open_tables(spark, data_dir).matches, start, end)


def best_team_min_matches(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    min_matches: int = 2,
) -> DataFrame:
    """Return the best team per gender in a period, among teams with at least `min_matches` matches."""
    return teams.best_teams(
        open_tables(spark, data_dir).matches, start, end, min_matches
    )


def top_strike_rates(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    count: int = 10,
) -> DataFrame:
    """Return the batters with the highest strike rates in a period (the top ten of 2019 by default)."""
    tables = open_tables(spark, data_dir)
    return batting.top_strike_rates(
        tables.deliveries, tables.matches, start, end, count
    )


def win_records_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win records by match type and year, with subtotals per format and per team."""
    return teams.records_by_format(open_tables(spark, data_dir).matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of teams."""
    return teams.head_to_head(open_tables(spark, data_dir).matches)


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the toss winner wins the match."""
    return teams.toss_advantage(open_tables(spark, data_dir).matches)


def biggest_victories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest winning margins by runs and by wickets."""
    return teams.biggest_victories(open_tables(spark, data_dir).matches)


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings with points and net run rate."""
    tables = open_tables(spark, data_dir)
    return teams.event_standings(tables.matches, tables.deliveries)


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning streak."""
    return teams.winning_streaks(open_tables(spark, data_dir).matches)


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent form and rest time before every match."""
    return teams.recent_form(open_tables(spark, data_dir).matches)


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical first-innings totals per venue."""
    tables = open_tables(spark, data_dir)
    return scoring.venue_scoring(tables.matches, tables.deliveries)


def team_scoring_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's scoring rate in the opening, middle and closing overs."""
    tables = open_tables(spark, data_dir)
    return scoring.scoring_by_phase(tables.deliveries, tables.matches)


def extras_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extras conceded by each fielding team per year."""
    tables = open_tables(spark, data_dir)
    return scoring.extras_conceded(tables.deliveries, tables.matches)


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of every innings."""
    return innings.innings_totals(open_tables(spark, data_dir).deliveries)


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs and wickets per over, with the running score."""
    return innings.over_progression(open_tables(spark, data_dir).deliveries)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batting partnership."""
    return innings.partnerships(open_tables(spark, data_dir).deliveries)


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every limited-overs chase after each ball."""
    tables = open_tables(spark, data_dir)
    return innings.chase_progress(tables.deliveries, tables.matches)


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard of every innings."""
    return batting.scorecards(open_tables(spark, data_dir).deliveries)


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting records by match type."""
    tables = open_tables(spark, data_dir)
    return batting.careers(tables.deliveries, tables.matches)


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fifty and hundred, with the delivery on which it was reached."""
    return batting.milestones(open_tables(spark, data_dir).deliveries)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's record against every bowler they have faced."""
    return batting.matchups(open_tables(spark, data_dir).deliveries)


def yearly_strike_rate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying batters with the highest strike rates per year, gender and match type."""
    tables = open_tables(spark, data_dir)
    return batting.yearly_leaders(tables.deliveries, tables.matches)


def strike_rates_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strike rates per player id, using rosters to disambiguate players who share a name."""
    tables = open_tables(spark, data_dir)
    return batting.strike_rates_by_player(
        tables.deliveries, tables.match_players, tables.players
    )


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures of every innings."""
    tables = open_tables(spark, data_dir)
    return bowling.scorecards(tables.deliveries, tables.matches)


def bowling_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling records by match type."""
    tables = open_tables(spark, data_dir)
    return bowling.careers(tables.deliveries, tables.matches)


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of three or more wickets from a bowler's consecutive deliveries."""
    return bowling.hat_tricks(open_tables(spark, data_dir).deliveries)


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fielder's catches, stumpings and run-outs."""
    return bowling.fielding_credits(open_tables(spark, data_dir).deliveries)


def player_of_match_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with the most player-of-the-match awards in each season."""
    return people.award_leaders(open_tables(spark, data_dir).matches)


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's record with every team they have played for."""
    tables = open_tables(spark, data_dir)
    return people.appearances(tables.match_players, tables.matches, tables.players)


def official_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts per official and role."""
    tables = open_tables(spark, data_dir)
    return people.official_workloads(tables.officials, tables.matches)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of batters, bowlers and batter-bowler pairs per season."""
    tables = open_tables(spark, data_dir)
    return estimates.estimate_distinct_players(tables.deliveries, tables.matches)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of batters' scores."""
    tables = open_tables(spark, data_dir)
    return estimates.estimate_score_quantiles(tables.deliveries, tables.matches)


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent batters across all deliveries, with approximate counts."""
    return estimates.estimate_frequent_batters(open_tables(spark, data_dir).deliveries)


def sql_season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match, delivery, player and official counts per season, using ad-hoc SQL."""
    return open_tables(spark, data_dir).sql(SEASON_OVERVIEW_SQL)
