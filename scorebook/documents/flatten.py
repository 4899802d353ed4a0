"""Flatten loadable documents into warehouse table rows. None of these transformations shuffle.

Each transformation takes the output of `parse_documents` and `keep_cols`, the columns to copy to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, md5, regexp_replace

from scorebook.documents.parsing import player_id_sql, registry_id_sql
from scorebook.functions.cricket import EXTRA_KINDS

# Placeholder for the second team when a document lists only one.
UNKNOWN_TEAM = "unknown"
OFFICIAL_ROLES = ("match_referee", "reserve_umpire", "tv_umpire", "umpire")


def match_id() -> Column:
    """Derive a deterministic UUID from the file name, so a match keeps its id across retries and revisions.

    It is marked as version 3, so it cannot collide with a random (version 4) UUID.
    """
    return regexp_replace(
        md5("file_name"), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def delivery_count() -> Column:
    """Count the deliveries in a document's valid innings."""
    return expr(
        "aggregate(flatten(innings.overs), 0, (total, bowled) -> total + size(bowled.deliveries))"
    )


def flatten_match_info(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per document, with the columns of the `matches` table."""
    margins_sql = "transform(margin_units, unit -> concat(to_json(unit::variant), ': ', info.outcome.by[unit]))"
    return documents_df.selectExpr(
        *keep_cols,
        "info.balls_per_over",
        "info.city",
        "get(info.dates, 0) AS `date`",
        *(
            f"info.event.`{field}` AS event_{field}"
            for field in ("name", "match_number", "group", "stage")
        ),
        "info.gender",
        "info.match_type",
        "cast(NULL AS int) AS match_type_number",
        "info.outcome.winner AS outcome_winner",
        f"if(size(margin_units) > 0, concat('{{', array_join({margins_sql}, ', '), '}}'), NULL) AS outcome_by",
        *(
            f"info.outcome.{field} AS outcome_{field}"
            for field in ("method", "result", "eliminator")
        ),
        "info.overs",
        "info.player_of_match",
        "info.season",
        "info.team_type",
        "get(info.teams, 0) AS team_1",
        f"coalesce(get(info.teams, 1), '{UNKNOWN_TEAM}') AS team_2",
        *(
            f"info.toss.{field} AS toss_{field}"
            for field in ("winner", "decision", "uncontested")
        ),
        "info.venue",
    )


def _explode_deliveries(
    documents_df: DataFrame, keep_cols: tuple[str, ...]
) -> DataFrame:
    """Return one row per `delivery`, with its innings, over, ball and sequence number within the document."""
    deliveries_sql = """flatten(transform(innings, (played, innings_place) ->
        flatten(transform(played.overs, bowled ->
            transform(bowled.deliveries, (delivery, ball_place) -> named_struct(
                'innings_number', innings_place + 1, 'team', played.team, 'over', bowled.over,
                'ball', ball_place + 1, 'delivery', delivery, 'declared', played.declared,
                'forfeited', played.forfeited, 'super_over', played.super_over))))))"""
    return documents_df.selectExpr(
        *keep_cols, f"posexplode({deliveries_sql}) AS (place, numbered)"
    ).selectExpr(*keep_cols, "place + 1 AS delivery_number", "numbered.*")


def delivery_rows(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per delivery, with the columns of the `innings` table. Only a delivery's first wicket is kept."""
    first_wicket_sql = "get(delivery.wickets, 0)"
    return _explode_deliveries(documents_df, keep_cols).selectExpr(
        *keep_cols,
        "delivery_number",
        "innings_number",
        "team",
        "`over`",
        "ball",
        "delivery.batter",
        "delivery.bowler",
        "delivery.non_striker",
        *(
            f"delivery.runs.{field} AS runs_{field}"
            for field in ("batter", "extras", "total", "non_boundary")
        ),
        *(f"delivery.extras.{kind} AS extras_{kind}" for kind in EXTRA_KINDS),
        f"{first_wicket_sql}.kind AS wicket_type",
        f"{first_wicket_sql}.player_out AS player_out",
        f"coalesce({first_wicket_sql}.fielders.name, array()) AS fielders",
        "declared",
        "forfeited",
        "super_over",
    )


def flatten_wickets(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per wicket and fielder. A wicket with no fielders gets one row with `fielder_number` 0."""
    return (
        _explode_deliveries(documents_df, keep_cols)
        .selectExpr("*", "posexplode(delivery.wickets) AS (wicket_place, wicket)")
        .selectExpr(
            "*", "posexplode_outer(wicket.fielders) AS (fielder_place, credited)"
        )
        .selectExpr(
            *keep_cols,
            "delivery_number",
            "wicket_place + 1 AS wicket_number",
            "coalesce(fielder_place + 1, 0) AS fielder_number",
            "innings_number",
            "wicket.kind",
            "wicket.player_out",
            "credited.name AS fielder",
            "credited.substitute",
        )
    )


def roster_rows(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per roster entry, resolving player ids from the same document's registry."""
    players_sql = f"""flatten(transform(map_entries(info.players), roster ->
        transform(roster.value, name -> named_struct(
            'player_id', {player_id_sql("name")}, 'team', roster.key,
            'player_name', name, 'registry_id', {registry_id_sql("name")}))))"""
    return documents_df.selectExpr(*keep_cols, f"inline({players_sql})")


def flatten_officials(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per distinct official and role in each document."""
    map_args_sql = ", ".join(
        f"'{role}', info.officials.{role}s" for role in OFFICIAL_ROLES
    )
    return documents_df.selectExpr(
        *keep_cols, f"explode(map({map_args_sql})) AS (role, names)"
    ).selectExpr(*keep_cols, "explode(array_distinct(names)) AS official_name", "role")
