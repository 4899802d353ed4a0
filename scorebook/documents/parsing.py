"""Parse and validate match documents using only built-in functions (no Python UDFs, no shuffle).

Innings make up most of a document, and in nearly all of them every value already has the expected
JSON type. A single typed `from_json` handles this fast path. Documents that fail the fast-path
check are parsed again as a variant and validated field by field. The small `info` section is
always validated as a variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.documents.format import INFO, INNINGS_RECORD, required
from scorebook.documents.kinds import TOO_LARGE, ListOf
from scorebook.functions.strict_json import (
    allow_repeated_keys,
    bind_once,
    may_have_long_integer,
    parse_typed,
    parse_variant,
    encode_long_integers,
)

# Rejection reasons for files and innings.
MALFORMED_DOCUMENT = "malformed_document"
MISSING_TEAMS_OR_DATES = "missing_teams_or_dates"
MISSING_MATCH_TYPE = "missing_match_type"
INVALID_INFO = "invalid_info"
NO_VALID_INNINGS = "no_valid_innings"
CONSTRAINT_VIOLATION = "constraint_violation"
INVALID_INNINGS = "invalid_innings"

_INNINGS_LIST_FIELD = required(ListOf(INNINGS_RECORD))
_RAW_INFO = "coalesce(plain.info, untyped.info)"


def registry_id_sql(name: str) -> str:
    """Return SQL that looks up a name in the document's registry, yielding null if it is missing."""
    return f"try_element_at(try_element_at(info.registry, 'people'), {name})"


def player_id_sql(name: str) -> str:
    """Return SQL for a player's id: the registry id, falling back to the name if that is missing or empty."""
    return f"if({registry_id_sql(name)} <> '', {registry_id_sql(name)}, {name})"


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Replace the JSON text column `body` with the parsed columns below. Other columns pass through.

    - `reason`: the rejection reason, or null if the file is loadable.
    - `valid`: whether the file matches the schema. It may still violate a warehouse constraint.
    - `info`, `innings`: the typed content, excluding invalid innings. Only meaningful if `valid`.
    - `margin_units`: the keys of `info.outcome.by` in document order.
    - `dropped_innings`: the 1-based positions of invalid innings in an otherwise valid file.
    - `breaches`: lists of (path, problem) violations, first for `info`, then for each dropped innings.
    """
    # Predicate pushdown inlines projected expressions into the filter, which would parse each
    # document several times. Wrapping the result in a generator blocks the pushdown.
    result_sql = f"inline(transform(array({_rejection_reason_sql()}), reason -> {_result_struct_sql()}))"
    return _apply_schema(_parse_and_validate(files_df)).selectExpr(
        *_passthrough_columns(files_df), result_sql
    )


def list_schema_violations(files_df: DataFrame) -> DataFrame:
    """Return one row per schema violation, replacing `body` with the dotted `path` and the `problem`.

    `info` and each innings are validated whenever they are objects, regardless of other errors in the file.
    """
    violations_sql = "flatten(array_compact(concat(array(info_problems), coalesce(checked_innings.problems, array()))))"
    return (
        _parse_and_validate(files_df)
        .selectExpr(*_passthrough_columns(files_df), f"inline({violations_sql})")
        .where(f"problem <> '{TOO_LARGE}'")
    )


def loadable(documents_df: DataFrame) -> DataFrame:
    """Filter parsed documents to those with no rejection reason."""
    return documents_df.where("reason IS NULL")


def _passthrough_columns(files_df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in files_df.columns if name != "body"]


def _conforms_to_schema(violations_sql: str) -> str:
    return f"forall({violations_sql}, found -> found.problem = '{TOO_LARGE}')"


def _parse_and_validate(files_df: DataFrame) -> DataFrame:
    """Parse `body` and list violations for `info` and for innings that missed the fast path (`plain`).

    The violation list is null for a value that is not an object.
    """
    allow_repeated_keys(files_df.sparkSession)
    typed_sql = parse_typed(
        "body", f"info: variant, innings: {_INNINGS_LIST_FIELD.kind.sql_type}"
    )
    can_use_fast_path = f"{_INNINGS_LIST_FIELD.is_plain('typed.innings', 0)} AND NOT {may_have_long_integer('typed.info')}"
    fast_path_sql = bind_once(
        "typed", typed_sql, f"if({can_use_fast_path}, typed, NULL)"
    )
    fallback_sql = bind_once(
        "exact",
        encode_long_integers("body"),
        parse_variant("exact", "struct<info: variant, innings: variant>"),
    )
    info_violations_sql = INFO.problems(_RAW_INFO, "'info'", 0)
    innings_violations_sql = INNINGS_RECORD.problems(
        "raw", "'innings', string(place)", 0
    )
    return (
        files_df.selectExpr("*", f"{fast_path_sql} AS plain")
        .selectExpr("*", f"if(plain IS NULL, {fallback_sql}, NULL) AS untyped")
        .selectExpr(
            "*",
            f"{info_violations_sql} AS info_problems",
            f"""transform(try_cast(untyped.innings AS array<variant>), (raw, place) ->
                    named_struct('raw', raw, 'position', place + 1, 'problems', {innings_violations_sql})
                ) AS checked_innings""",
        )
    )


def _apply_schema(validated_df: DataFrame) -> DataFrame:
    """Cast `info` and the valid innings to their schema types and fill in defaults."""
    valid_innings_sql = (
        f"filter(checked_innings, checked -> {_conforms_to_schema('checked.problems')})"
    )
    info_sql = bind_once(
        "loose", f"try_cast({_RAW_INFO} AS {INFO.cast_type})", INFO.finish("loose", 0)
    )
    innings_sql = bind_once(
        "loose",
        f"try_cast(checked.raw AS {INNINGS_RECORD.cast_type})",
        INNINGS_RECORD.finish("loose", 0),
    )
    return validated_df.selectExpr(
        "*",
        f"if({_conforms_to_schema('info_problems')}, {info_sql}, NULL) AS info",
        f"coalesce(plain.innings, transform({valid_innings_sql}, checked -> {innings_sql}), array()) AS innings",
        f"size(info_problems) > 0 OR exists({valid_innings_sql}, checked -> size(checked.problems) > 0) AS overflows",
    )


def _is_blank(field: str) -> str:
    json_sql = f"to_json(try_variant_get({_RAW_INFO}, '$.{field}'))"
    return f"""coalesce({json_sql} IN ('null', '""', '[]', '{{}}', '0', '0.0', '-0.0', 'false'), true)"""


def _rejection_reason_sql() -> str:
    """Return SQL for the first validation rule that a typed document fails, or null if all pass."""
    player_ids_sql = (
        f"transform(flatten(map_values(info.players)), name -> {player_id_sql('name')})"
    )
    has_duplicate_player = bind_once(
        "ids", player_ids_sql, "size(array_distinct(ids)) < size(ids)"
    )
    all_innings_are_objects = (
        "forall(checked_innings, checked -> checked.problems IS NOT NULL)"
    )
    return f"""CASE
        WHEN plain IS NULL AND untyped IS NULL THEN '{MALFORMED_DOCUMENT}'
        WHEN {_RAW_INFO} IS NOT NULL AND info_problems IS NULL THEN '{MALFORMED_DOCUMENT}'
        WHEN {_is_blank("teams")} OR {_is_blank("dates")} THEN '{MISSING_TEAMS_OR_DATES}'
        WHEN {_is_blank("match_type")} THEN '{MISSING_MATCH_TYPE}'
        WHEN info IS NULL THEN '{INVALID_INFO}'
        WHEN untyped.innings IS NOT NULL AND {all_innings_are_objects} IS NOT TRUE THEN '{MALFORMED_DOCUMENT}'
        WHEN size(innings) = 0 THEN '{NO_VALID_INNINGS}'
        WHEN overflows OR {has_duplicate_player} THEN '{CONSTRAINT_VIOLATION}' END"""


def _result_struct_sql() -> str:
    """Return SQL for the struct of output columns. Expects `reason` to be in scope."""
    # Variants sort their keys, so the rare multi-unit margin is reparsed from the raw JSON to preserve key order.
    margin_json_sql = "from_json(from_json(from_json(body, 'info string').info, 'outcome string').outcome, 'by string').by"
    reached_innings_checks = (
        f"reason IS NULL OR reason IN ('{NO_VALID_INNINGS}', '{CONSTRAINT_VIOLATION}')"
    )
    dropped_innings_sql = f"filter(checked_innings, checked -> ({reached_innings_checks}) AND NOT {_conforms_to_schema('checked.problems')})"
    info_violations_sql = f"if(reason = '{INVALID_INFO}', info_problems, array())"
    violations_sql = f"concat(array({info_violations_sql}), coalesce({dropped_innings_sql}.problems, array()))"
    return f"""named_struct(
        'reason', reason,
        'valid', reason IS NULL OR reason = '{CONSTRAINT_VIOLATION}',
        'info', info,
        'innings', innings,
        'margin_units', if(size(info.outcome.by) > 1,
                           array_distinct(json_object_keys({margin_json_sql})), map_keys(info.outcome.by)),
        'dropped_innings', coalesce({dropped_innings_sql}.position, array()),
        'breaches', transform({violations_sql}, listed -> filter(listed, found -> found.problem <> '{TOO_LARGE}')))"""
