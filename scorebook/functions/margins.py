"""Parse the winning margin from the JSON string in `matches.outcome_by`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.functions.strict_json import allow_repeated_keys, parse_variant


def with_margin(matches_df: DataFrame) -> DataFrame:
    """Add `margin_runs`, `margin_wickets` and `by_an_innings`.

    A margin is null unless `outcome_by` is a single JSON object and the margin's value is a JSON integer.
    """
    allow_repeated_keys(matches_df.sparkSession)
    parsed_sql = parse_variant(
        "outcome_by", "struct<runs: variant, wickets: variant, innings: variant>"
    )
    return matches_df.selectExpr(
        "*",
        f"""inline(transform(array({parsed_sql}), margin -> struct(
                {_variant_to_bigint("margin.runs")} AS margin_runs,
                {_variant_to_bigint("margin.wickets")} AS margin_wickets,
                margin.innings IS NOT NULL AS by_an_innings)))""",
    )


def _variant_to_bigint(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"
