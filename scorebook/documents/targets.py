"""Extract official chase targets, an optional document field that loads discard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.documents.format import INTEGER
from scorebook.documents.parsing import loadable, parse_documents
from scorebook.functions.strict_json import scalar_type, parse_variant


def build_chase_targets(files_df: DataFrame) -> DataFrame:
    """Return one row per valid innings with a target in a loadable file, including the derived chase result.

    A target is included if its `runs` is a 32-bit integer under the schema's rules. `shortened` flags targets
    with fewer overs than scheduled, and `agrees` flags recorded outcomes that match the chase result.
    """
    # JSON keys can use Unicode escapes, so a file is only safe to skip if it has neither the word nor an escape.
    candidates_df = files_df.where(r"contains(body, 'target') OR contains(body, r'\u')")
    parsed_sql = parse_variant(
        "body", "struct<innings: array<struct<target: variant>>>"
    )
    raw_targets_df = candidates_df.selectExpr(
        "file_name", "body", f"{parsed_sql}.innings.target AS targets"
    )
    documents_df = loadable(parse_documents(raw_targets_df))
    valid_innings_targets_sql = "filter(targets, (target, place) -> NOT array_contains(dropped_innings, place + 1))"
    chases_df = documents_df.selectExpr(
        "file_name",
        "info.overs AS scheduled_overs",
        "info.outcome",
        f"""posexplode(zip_with(innings, {valid_innings_targets_sql}, (played, target) -> named_struct(
            'team', played.team,
            'runs', aggregate(flatten(played.overs.deliveries).runs.total, 0L, (so_far, runs) -> so_far + runs),
            'target', try_cast(target AS struct<runs: variant, overs: variant>)))) AS (place, chase)""",
    ).select("*", "chase.*")
    valid_chases_df = chases_df.where(
        f"{INTEGER.problem('target.runs')} IS NULL"
    ).selectExpr(
        "*",
        "try_cast(target.runs AS int) AS target_runs",
        f"if({scalar_type('target.overs')} = 'number', try_cast(target.overs AS double), NULL) AS target_overs",
    )
    result_sql = "CASE WHEN runs >= target_runs THEN 'won' WHEN runs + 1 = target_runs THEN 'tied' ELSE 'lost' END"
    return valid_chases_df.selectExpr(
        "file_name",
        "place + 1 AS innings_number",
        "team",
        "target_runs",
        "target_overs",
        "target_overs < scheduled_overs AS shortened",
        "outcome.method AS outcome_method",
        "runs",
        f"{result_sql} AS chase_result",
        f"""CASE {result_sql} WHEN 'won' THEN outcome.winner = team WHEN 'tied' THEN outcome.result = 'tie'
            ELSE outcome.winner <> team END IS TRUE AS agrees""",
    )
