"""The rules of cricket as expressions over the columns of `innings` and `matches`.

Predicates in this module never return null, so they are safe to negate or count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

INNINGS_KEY = ("match_id", "innings_number")
WICKETS_PER_INNINGS = 10
EXTRA_KINDS = ("byes", "legbyes", "noballs", "penalty", "wides")

# Dismissal types credited to the bowler.
BOWLER_WICKETS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)
# Recorded as wickets, but not counted as dismissals.
RETIREMENTS = ("retired hurt", "retired not out")
# Identifies rain-rule (Duckworth-Lewis) results, which are excluded from win records.
RAIN_RULE = "D/L"


def is_ball_faced() -> Column:
    """Return whether the delivery counts as a ball faced (anything but a wide)."""
    return expr("coalesce(extras_wides, 0) <= 0")


def is_legal_delivery() -> Column:
    """Return whether the delivery counts towards the over (neither a wide nor a no-ball)."""
    return expr("coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0")


def is_dismissal() -> Column:
    """Return whether the batting team loses a wicket."""
    return expr(f"coalesce(wicket_type NOT IN {RETIREMENTS}, false)")


def is_bowler_wicket() -> Column:
    """Return whether a wicket is credited to the bowler."""
    return expr(f"wicket_type IS NOT NULL AND wicket_type IN {BOWLER_WICKETS}")


def is_boundary(runs: int) -> Column:
    """Return whether the batter hit a boundary worth `runs`, excluding fours and sixes that were run."""
    return expr(f"runs_batter <=> {runs} AND runs_non_boundary IS NOT TRUE")


def in_regular_play() -> Column:
    """Return whether the delivery is outside a super over."""
    return expr("super_over IS NOT TRUE")


def extras_of(extra_type: str) -> Column:
    """Return the extras of one type, defaulting to 0, as a bigint to avoid overflow in sums."""
    return expr(f"coalesce(extras_{extra_type}, 0L)")


def runs_conceded() -> Column:
    """Return the runs charged to the bowler: runs off the bat, wides and no-balls."""
    return col("runs_batter") + extras_of("wides") + extras_of("noballs")


def scheduled_balls() -> Column:
    """Return the scheduled number of legal deliveries per innings, or null if overs are unlimited."""
    return expr("bigint(overs) * balls_per_over")


def phase() -> Column:
    """Return 'opening' for the first fifth of the scheduled overs, 'closing' for the last fifth, else 'middle'."""
    return expr(
        "CASE WHEN 5L * `over` < overs THEN 'opening' WHEN 5L * `over` >= 4L * overs THEN 'closing' ELSE 'middle' END"
    )


def decided_by_rain_rule() -> Column:
    """Return whether `outcome_method` contains `RAIN_RULE` (case-sensitive)."""
    return expr(
        f"outcome_method IS NOT NULL AND contains(outcome_method, '{RAIN_RULE}')"
    )


def counts_for_records() -> Column:
    """Return whether the match counts towards win records: not a tie, draw, no-result or rain-rule result."""
    return col("outcome_result").isNull() & ~decided_by_rain_rule()


def has_regular_result() -> Column:
    """Return whether the match ended normally, with no special result or method."""
    return expr("outcome_result IS NULL AND outcome_method IS NULL")


def won_by(team_column: str) -> Column:
    """Return whether the team in `team_column` won outright. Tie-break wins do not count."""
    return expr(
        f"outcome_result IS NULL AND coalesce(outcome_winner = {team_column}, false)"
    )


def has_single_winner() -> Column:
    """Return whether exactly one of the two listed teams won outright."""
    return won_by("team_1") != won_by("team_2")


def explode_teams() -> Column:
    """Explode a match into one row per distinct team, in the column `team`."""
    return expr("explode(array_distinct(array(team_1, team_2))) AS team")
