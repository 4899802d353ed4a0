"""The format of a match document: one JSON object with `info` and a list of `innings`.

This is the only place that states the fields. The schemas, checks and conversions of
`scorebook.documents.parsing` all follow from it. There are no range or cross-field rules;
`scorebook.quality.audits` looks for such contradictions after loading.
"""

from __future__ import annotations

from scorebook.documents.kinds import (
    Field,
    Boolean,
    Integer,
    JsonType,
    ListOf,
    MapOf,
    Record,
    Text,
    TextOrNumber,
    WholeNumber,
)

TEXT, INTEGER, FLAG = Text(), Integer(), Boolean()
TEXT_LIST = ListOf(TEXT)
MARGIN = MapOf(WholeNumber())


def required(kind: JsonType) -> Field:
    """Must be present and not null."""
    return Field(kind, required=True)


def optional(kind: JsonType) -> Field:
    """May be absent or null."""
    return Field(kind)


def integer_with_default(default: int) -> Field:
    """Is `default` when absent, but may not be null."""
    return Field(INTEGER, default=default)


INFO = Record(
    balls_per_over=integer_with_default(6),
    city=optional(TEXT),
    dates=required(TEXT_LIST),
    event=optional(
        Record(
            name=required(TEXT),
            match_number=optional(INTEGER),
            group=optional(TEXT),
            stage=optional(TEXT),
        )
    ),
    gender=required(TEXT),
    match_type=required(TEXT),
    officials=optional(
        Record(
            match_referees=optional(TEXT_LIST),
            reserve_umpires=optional(TEXT_LIST),
            tv_umpires=optional(TEXT_LIST),
            umpires=optional(TEXT_LIST),
        )
    ),
    outcome=required(
        Record(
            winner=optional(TEXT),
            by=optional(MARGIN),
            method=optional(TEXT),
            result=optional(TEXT),
            eliminator=optional(TEXT),
        )
    ),
    overs=optional(INTEGER),
    player_of_match=optional(TEXT_LIST),
    players=required(MapOf(TEXT_LIST)),
    registry=required(MapOf(MapOf(TEXT))),
    season=required(TextOrNumber()),
    team_type=required(TEXT),
    teams=required(TEXT_LIST),
    toss=required(
        Record(
            decision=required(TEXT), winner=required(TEXT), uncontested=optional(FLAG)
        )
    ),
    venue=optional(TEXT),
)

WICKET = Record(
    kind=required(TEXT),
    player_out=required(TEXT),
    fielders=optional(ListOf(Record(name=required(TEXT), substitute=optional(FLAG)))),
)

DELIVERY = Record(
    batter=required(TEXT),
    bowler=required(TEXT),
    non_striker=required(TEXT),
    runs=required(
        Record(
            batter=integer_with_default(0),
            extras=integer_with_default(0),
            total=integer_with_default(0),
            non_boundary=optional(FLAG),
        )
    ),
    extras=optional(
        Record(
            byes=optional(INTEGER),
            legbyes=optional(INTEGER),
            noballs=optional(INTEGER),
            penalty=optional(INTEGER),
            wides=optional(INTEGER),
        )
    ),
    wickets=optional(ListOf(WICKET)),
)

INNINGS_RECORD = Record(
    team=required(TEXT),
    overs=required(
        ListOf(Record(over=required(INTEGER), deliveries=required(ListOf(DELIVERY))))
    ),
    declared=optional(FLAG),
    forfeited=optional(FLAG),
    super_over=optional(FLAG),
)
