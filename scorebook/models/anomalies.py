"""Find possible scoring errors: matches that are outliers in delivery outcomes, sequence or player workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    lag,
    when,
    xxhash64,
)

from scorebook.functions.cricket import (
    INNINGS_KEY,
    extras_of,
    is_bowler_wicket,
    is_dismissal,
)
from scorebook.operators.groups import (
    aggregate,
    sums,
    estimate_task_count,
    with_group_totals,
)
from scorebook.warehouse.scratch import checkpoint_reliably

# In standard deviations. Well above random variation, even with many signals tested per match.
ANOMALY_THRESHOLD = 4.5
# Converts the median absolute deviation (MAD) of normally distributed data to a standard deviation.
MAD_SCALE_FACTOR = 1.4826
# Multi-run deliveries required to flag an over as a duplicate. Overs of only dots and singles repeat by chance.
MIN_OVER_SCORES = 2

# Including the team in the key distinguishes two innings stored under the same innings number.
_INNINGS = [*INNINGS_KEY, "team"]


def _signal_conditions() -> dict[str, Column]:
    """Return a predicate for each delivery category whose share is compared across matches."""
    return {
        "dot_balls": expr("runs_total = 0"),
        "singles": expr("runs_batter = 1"),
        "twos_and_threes": expr("runs_batter IN (2, 3)"),
        "fours": expr("runs_batter = 4"),
        "sixes": expr("runs_batter = 6"),
        "rare_scores": expr("runs_batter NOT IN (0, 1, 2, 3, 4, 6)"),
        "wides": extras_of("wides") > 0,
        "no_balls": extras_of("noballs") > 0,
        "byes": extras_of("byes") + extras_of("legbyes") > 0,
        "bowler_wickets": is_bowler_wicket(),
        "other_dismissals": is_dismissal() & ~is_bowler_wicket(),
        "one_name_in_two_roles": expr(
            "batter IN (bowler, non_striker) OR bowler = non_striker"
        ),
    }


def _with_batter_totals(partial_aggs: DataFrame) -> DataFrame:
    """Add each batter's delivery count (`faced`) and first dismissal position (`out_at`) within the innings."""
    # The dismissed player may not be on strike, so emit an extra row keyed by that player for each dismissal.
    exploded = partial_aggs.withColumn(
        "is_exit",
        expr("explode(if(player_out IS NULL, array(false), array(false, true)))"),
    )
    exploded = exploded.withColumn("player", expr("if(is_exit, player_out, batter)"))
    player_window = Window.partitionBy(*_INNINGS, "player")
    faced = expr("sum(if(is_exit, 0, deliveries))")
    out_at = expr("min(if(is_exit, last_id, NULL))")
    return exploded.withColumns(
        {"faced": faced.over(player_window), "out_at": out_at.over(player_window)}
    ).where("NOT is_exit")


def _aggregate_match_counts(
    partial_aggs: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Sum `count_cols` per match, and count the deliveries in each sequence or player-workload pattern."""
    overs = aggregate(
        _with_batter_totals(partial_aggs),
        [*_INNINGS, "over", "bowler"],
        **sums(*count_cols, "scoring"),
        content=bit_xor("content"),
        after_dismissal=expr("sum(if(last_id > out_at, deliveries, 0))"),
        faced=F.max("faced"),
    )
    bowler_window = Window.partitionBy(*_INNINGS, "bowler").orderBy("over")
    full_bowler_window = bowler_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_complete_key = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*_INNINGS, "bowler"])
    )
    is_distinctive = col("scoring") >= MIN_OVER_SCORES
    flagged_overs = overs.withColumns(
        {
            "bowled": F.sum("deliveries").over(full_bowler_window),
            "follows_own": has_complete_key
            & (lag("over").over(bowler_window).cast("bigint") + 1 == col("over")),
            "is_copy": is_distinctive
            & (
                F.sum(is_distinctive.cast("int")).over(
                    Window.partitionBy("content", *_INNINGS)
                )
                > 1
            ),
        }
    )
    pattern_aggs = {
        "bowler_in_consecutive_overs": expr("sum(if(follows_own, deliveries, 0))"),
        "copied_overs": expr("sum(if(is_copy, deliveries, 0))"),
        "batting_after_dismissal": F.sum("after_dismissal"),
        "busiest_bowler": F.max("bowled"),
        "busiest_batter": F.max("faced"),
    }
    innings = aggregate(flagged_overs, _INNINGS, **sums(*count_cols), **pattern_aggs)
    return aggregate(innings, ["match_id"], **sums(*count_cols, *pattern_aggs))


def detect_anomalous_matches(
    deliveries: DataFrame, matches: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each match's most anomalous `signal` relative to its match type, scored in standard deviations.

    A signal is the share of deliveries in a given category or pattern. Its deviation is the square root
    of the binomial likelihood-ratio statistic, which has the same spread under the null hypothesis
    regardless of event rate or match length. Real matches are overdispersed, so the spread is
    scaled up to that of the match type, using a median-based estimate that is robust to outliers.
    """
    signals = _signal_conditions()
    # No pattern spans innings, so the deliveries are shuffled only once. This reduces them to a few rows per over.
    partial_aggs = aggregate(
        deliveries.where("match_id IS NOT NULL").repartition(
            estimate_task_count(deliveries), *_INNINGS
        ),
        [
            *_INNINGS,
            "over",
            "bowler",
            "batter",
            when(is_dismissal(), col("player_out")).alias("player_out"),
        ],
        deliveries=count("*"),
        scoring=count_if(col("runs_total") > 1),
        last_id=F.max("innings_id"),
        content=bit_xor(
            xxhash64(
                "ball", "batter", "bowler", "non_striker", "runs_batter", "runs_total"
            )
        ),
        **{name: count_if(condition) for name, condition in signals.items()},
    )
    counts = _aggregate_match_counts(partial_aggs, ["deliveries", *signals])
    counts_with_type = checkpoint_reliably(
        counts.join(matches.select("match_id", "match_type"), "match_id")
    )
    signal_counts = counts_with_type.unpivot(
        ["match_id", "match_type", "deliveries"], None, "signal", "hits"
    )

    group_keys = ["match_type", "signal"]
    log_likelihood_ratio = """if(hits > 0, hits * ln(share / usual_share), 0)
        + if(hits < deliveries, (deliveries - hits) * ln((1 - share) / (1 - usual_share)), 0)"""
    deviations = with_group_totals(
        signal_counts, group_keys, usual_share=expr("sum(hits) / sum(deliveries)")
    ).selectExpr(
        "*",
        "hits / deliveries AS share",
        f"sqrt(2 * greatest({log_likelihood_ratio}, 0)) AS deviation",
    )
    spread = expr(
        f"greatest(1, {MAD_SCALE_FACTOR}D * percentile_approx(deviation, 0.5, 1000))"
    )
    scored = with_group_totals(deviations, group_keys, spread=spread)
    top_signals = aggregate(
        scored,
        ["match_id", "match_type", "deliveries"],
        top=expr(
            "max(struct(deviation / spread AS score, signal, share, usual_share))"
        ),
    )
    return (
        top_signals.select("*", "top.*")
        .drop("top")
        .withColumn("is_unusual", col("score") >= threshold)
    )
