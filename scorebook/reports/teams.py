"""Reports on team results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from scorebook.functions.cricket import (
    counts_for_records,
    explode_teams,
    in_regular_play,
    is_legal_delivery,
    won_by,
)
from scorebook.functions.dates import (
    REPORT_END,
    REPORT_START,
    is_dated,
    match_day,
    match_year,
    played_between,
)
from scorebook.functions.margins import with_margin
from scorebook.functions.rates import per_over, rounded_per_hundred
from scorebook.operators.groups import (
    aggregate,
    first_per_group,
    skew_aware_join,
    top_n_per_group,
)
from scorebook.operators.ordered import Ordering, with_running_totals

POINTS_PER_WIN = 2


def _count_matches_and_wins(matches: DataFrame, *keys: Column | str) -> DataFrame:
    """Count matches and wins per key in a single scan. Each match is exploded into one row per `team`."""
    team_matches = matches.where(counts_for_records()).selectExpr(
        "*", "explode(array(team_1, team_2)) AS team"
    )
    return aggregate(
        team_matches,
        keys,
        total_matches=count("*"),
        total_wins=count_if(won_by("team")),
    )


def _with_win_percentage(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "win_percentage", rounded_per_hundred("total_wins", "total_matches")
    )


def yearly_records(matches: DataFrame) -> DataFrame:
    """Return the rows of `win_records` unsorted. `matches` may be a streaming DataFrame."""
    return _with_win_percentage(
        _count_matches_and_wins(
            matches.withColumn("year", match_year()), "year", "gender", "team"
        )
    )


def win_records(matches: DataFrame) -> DataFrame:
    """Return matches, wins and win percentage per year, gender and team, latest year and best team first.

    Excludes ties, draws, no-results and matches decided by the rain rule.
    """
    return yearly_records(matches).orderBy(
        desc("year"), "gender", desc("win_percentage"), "team"
    )


def best_teams(
    matches: DataFrame,
    start: str = REPORT_START,
    end: str = REPORT_END,
    min_matches: int = 1,
) -> DataFrame:
    """Return the team with the highest win rate in the period for each gender, breaking ties by team name."""
    records = _count_matches_and_wins(
        matches.where(played_between(start, end)), "gender", "team"
    )
    eligible = records.where(col("total_matches") >= min_matches)
    top_teams = first_per_group(
        eligible, ["gender"], [expr("total_wins / total_matches").desc(), "team"]
    )
    return _with_win_percentage(top_teams).orderBy("gender")


def records_by_format(matches: DataFrame) -> DataFrame:
    """Return win records per team, match type and year, with format and team subtotals identified by `level`."""
    keys = ["gender", "team", "match_type", "year"]
    yearly_counts = _count_matches_and_wins(
        matches.withColumn("year", match_year()), *keys
    )
    rollup = yearly_counts.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'format' ELSE 'team' END AS level"
        ),
        F.sum("total_matches").alias("total_matches"),
        F.sum("total_wins").alias("total_wins"),
    )
    return _with_win_percentage(
        rollup.select("level", *keys, "total_matches", "total_wins")
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of opponents. `team_a` is the first alphabetically."""
    pairs = matches.where("team_1 <> team_2").selectExpr(
        "*", "least(team_1, team_2) AS team_a", "greatest(team_1, team_2) AS team_b"
    )
    is_tie = expr("outcome_result <=> 'tie'")
    return aggregate(
        pairs,
        ["gender", "team_a", "team_b"],
        played=count("*"),
        wins_a=count_if(won_by("team_a")),
        wins_b=count_if(won_by("team_b")),
        tied=count_if(is_tie),
        other=count_if(~(won_by("team_a") | won_by("team_b") | is_tie)),
        last_date=F.max(match_day()).cast("string"),
    )


def toss_advantage(matches: DataFrame) -> DataFrame:
    """Return the toss winner's match win rate by toss decision, excluding uncontested tosses."""
    decided = matches.where(counts_for_records()).where(
        "outcome_winner IS NOT NULL AND toss_uncontested IS NOT TRUE"
    )
    return aggregate(
        decided,
        ["gender", "match_type", "toss_decision"],
        total_matches=count("*"),
        toss_winner_wins=count_if(won_by("toss_winner")),
    ).withColumn("win_share", expr("toss_winner_wins / total_matches"))


def biggest_victories(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest margins by runs and by wickets per gender and match type, excluding innings victories."""
    victories = (
        with_margin(matches.where("outcome_winner IS NOT NULL"))
        .where("NOT by_an_innings")
        .selectExpr(
            "*",
            "stack(2, 'runs', margin_runs, 'wickets', margin_wickets) AS (unit, margin)",
        )
        .where("margin IS NOT NULL")
    )
    keys = ["gender", "match_type", "unit"]
    top_victories = top_n_per_group(
        victories, keys, [desc("margin"), "match_id"], top_n
    )
    return top_victories.selectExpr(
        *keys, "place", "match_id", "outcome_winner AS winner", "margin"
    )


def _run_rate_where(condition: str) -> Column:
    return per_over(
        f"sum(runs) FILTER (WHERE {condition})",
        f"sum(balls) FILTER (WHERE {condition})",
    )


def event_standings(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build a league table per event, season and gender. Points are split for a tie, draw or no-result.

    Net run rate excludes super overs and no-results. Teams with equal points get the same rank.
    """
    event_keys = ["event_name", "season", "gender"]
    event_matches = matches.where("event_name IS NOT NULL AND team_1 <> team_2")
    records = aggregate(
        event_matches.select("*", explode_teams()),
        [*event_keys, "team"],
        played=count("*"),
        won=count_if(won_by("team")),
        shared=count("outcome_result"),
    ).withColumn("points", expr(f"{POINTS_PER_WIN} * won + shared"))

    # Rank the few distinct point totals to avoid shuffling all of an event's teams into one task.
    higher_points = (
        Window.partitionBy(*event_keys)
        .orderBy(desc("points"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = aggregate(records, [*event_keys, "points"], teams=count("*")).select(
        *event_keys,
        "points",
        (zeroifnull(F.sum("teams").over(higher_points)) + 1).cast("int").alias("place"),
    )

    scores = aggregate(
        deliveries.where(in_regular_play()),
        ["match_id", col("team").alias("batting_team")],
        runs=F.sum("runs_total"),
        balls=count_if(is_legal_delivery()),
    )
    run_rates = aggregate(
        event_matches.where("NOT outcome_result <=> 'no result'")
        .join(scores, "match_id")
        .select("*", explode_teams()),
        [*event_keys, "team"],
        net_run_rate=_run_rate_where("batting_team = team")
        - _run_rate_where("batting_team <> team"),
    )
    return skew_aware_join(
        records.join(run_rates, [*event_keys, "team"], "left"),
        ranks,
        [*event_keys, "points"],
    )


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning streak, the earliest if tied. A no-result does not end a streak."""
    team_matches = (
        matches.where(is_dated())
        .where("NOT outcome_result <=> 'no result'")
        .select("*", explode_teams())
    )
    # The two-character match id prefix limits skew by splitting even a single date into many blocks.
    by_date = Ordering(
        ("gender", "team"), ("date", "match_id"), "concat(`date`, left(match_id, 2))"
    )
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    running_counts = with_running_totals(
        team_matches.withColumn("won", won_by("team")), by_date, setbacks=~col("won")
    )
    win_date = when(col("won"), match_day())
    streaks = aggregate(
        running_counts,
        ["gender", "team", "setbacks"],
        wins=count_if("won"),
        first_date=F.min(win_date).cast("string"),
        last_date=F.max(win_date).cast("string"),
    )
    longest_streaks = aggregate(
        streaks,
        ["gender", "team"],
        best=expr(
            "max_by(struct(wins, first_date, last_date, setbacks), struct(wins, -setbacks))"
        ),
        all_setbacks=F.max("setbacks"),
    )
    return longest_streaks.where("best.wins > 0").selectExpr(
        "gender",
        "team",
        "best.wins",
        "best.first_date",
        "best.last_date",
        "best.setbacks = all_setbacks AS ongoing",
    )


def recent_form(matches: DataFrame) -> DataFrame:
    """Return matches and wins in the previous 365 days, plus rest days, for each team in each dated match."""
    team_day_keys = ["gender", "team", "day"]
    team_matches = matches.where(is_dated()).select(
        "*", unix_date(match_day()).alias("day"), explode_teams()
    )
    # Pre-aggregating limits a team's window partition to one row per day, regardless of match count.
    team_window = Window.partitionBy("gender", "team").orderBy("day")
    trailing_year = team_window.rangeBetween(-365, -1)
    form = aggregate(
        team_matches, team_day_keys, played=count("*"), won=count_if(won_by("team"))
    ).select(
        *team_day_keys,
        zeroifnull(F.sum("played").over(trailing_year)).alias("played_365"),
        zeroifnull(F.sum("won").over(trailing_year)).alias("won_365"),
        (col("day") - lag("day").over(team_window)).alias("rest_days"),
    )
    return skew_aware_join(team_matches, form, team_day_keys).select(
        "match_id", "team", "played_365", "won_365", "rest_days"
    )
