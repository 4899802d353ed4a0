"""Redact PII, and the terms that could disclose it, using only built-in Spark functions.

Protected entities are detected with regexes. Removing them is not enough if other terms disclose them,
such as a rare surname that nearly always co-occurs with one address. Following Sánchez and Batet
("C-sanitized", 2016), a term t discloses the fraction PMI(c; t) / IC(c) of the information content
of an entity c, with probabilities estimated from all documents in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from scorebook.llm.corpus import select_texts
from scorebook.llm.workspace import materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join, with_group_totals

GENERALISED, REMOVED = "generalised", "removed"
# Terms are truncated to this length for comparison, which bounds the number of substrings per entity.
MAX_TERM_CHARS = 64

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check for 14 to 19 digits with a valid Luhn checksum (double every second digit from the right, then sum all digits)."""
    digits = reverse(split(_extract_digits(value), "")).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted, lit(0), lambda acc, x: acc + x - when(x > 9, 9).otherwise(0)
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class EntityKind:
    """A PII type: its regex, a match validator, and a cheap prefilter regex (`clue`) that any match must contain."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    clue: str


# Possessive quantifiers and lookbehinds do not change the matches, but keep time linear and stack depth constant.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda ip: ip.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN})+$"),
        "[0-9]",
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, "[0-9]"),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: length(_extract_digits(phone)).between(10, 15),
        r"\+",
    ),
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    The term must disclose more than `max_share` of the entity's information content. Any rare word that
    happens to co-occur with a rare entity does so, so evidence of an association is also required. Either
    the term is part of the entity, like the name in an email address, or their PMI, summed over the distinct
    texts where they co-occur, reaches `min_evidence_bits` and exceeds what one chance co-occurrence can
    give. A term is generalised to its first `stem_chars` characters, which cover all terms with that prefix.

    With `everywhere`, a term with enough PMI evidence is also redacted in texts without its entity.
    Use this on a deduplicated corpus, since near-duplicates inflate the evidence for all their rarer words.
    """

    max_share: float = 0.9
    min_evidence_bits: float = 20.0
    stem_chars: int = 3
    everywhere: bool = False


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return (doc_id, spans, text) for every row, with the detected PII spans and the redacted text.

    A span is (kind, start, end) in code points, end exclusive; spans are ordered by start, then by
    kind. Entity kinds are matched independently, leftmost first, so their spans may overlap; matches
    that fail validation are dropped. In a document that contains an entity, each term that discloses it
    is `generalised` if its generalisation discloses none of that document's entities, and otherwise
    `removed`. By default, documents without entities are unchanged.

    Null text is treated as empty. Results depend only on the texts, so null and duplicate ids need no
    special handling, and every row counts towards the probabilities. Long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs).withColumn("text_key", unhex(md5("text")))
    with workspace(docs.sparkSession, "personal-data") as stage:
        pii_texts = texts.where(_has_entity(col("text")))
        pii_texts = aggregate(
            pii_texts, ["text_key"], text=first("text"), copies=count("*")
        )
        pii_texts = stage(
            pii_texts.withColumn(
                "width",
                size(array_distinct(_extract_matches(col("text"), _TERM_PATTERN))),
            )
        )
        entities = stage(_find_entity_mentions(pii_texts))
        text_entities = stage(_group_entities(pii_texts, entities))
        co_occurrences = _count_co_occurrences(
            text_entities,
            _explode_terms(pii_texts, disclosure, "text_key", "copies"),
            disclosure,
        )
        disclosing_terms = stage(
            _find_disclosing_terms(texts, co_occurrences, disclosure)
        )

        terms_to_redact = skew_aware_join(
            text_entities.select("text_key", "entity").distinct(),
            disclosing_terms,
            ["entity"],
        )
        terms_to_redact = terms_to_redact.select("text_key", "term")
        if disclosure.everywhere:
            global_terms = disclosing_terms.where("is_proven").select("term").distinct()
            terms_to_redact = terms_to_redact.union(
                skew_aware_join(
                    _explode_terms(texts, disclosure, "text_key"),
                    global_terms,
                    ["term"],
                )
            )
        terms_to_redact = stage(terms_to_redact.distinct())
        if disclosure.everywhere:
            pii_texts = skew_aware_join(
                texts, terms_to_redact, ["text_key"], "left_semi"
            ).dropDuplicates(["text_key"])
        mentions = entities.unionByName(
            _find_term_mentions(pii_texts, terms_to_redact, disclosure)
        )
        text_spans = materialize_result(_build_spans(mentions), "personal-data")

    annotated = skew_aware_join(texts, text_spans, ["text_key"], "left")
    spans = transform(
        coalesce("spans", array().cast(text_spans.schema["spans"].dataType)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return annotated.select(
        "doc_id", spans.alias("spans"), _redact_spans().alias("text")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _has_entity(text: Column) -> Column:
    conditions = (
        text.rlike(kind.clue)
        & exists(_extract_matches(text, kind.pattern), kind.is_valid)
        for kind in ENTITY_KINDS
    )
    return when(
        text.rlike("[0-9@]"), reduce(lambda acc, condition: acc | condition, conditions)
    )


def _locate_matches(texts: DataFrame, patterns: list[str]) -> DataFrame:
    """Return (text_key, priority, value, start, end) for each match, where `priority` is the pattern's index.

    Spark has no function that returns all match offsets, so they come from a running sum of match and gap lengths.
    """
    match_arrays = [
        arrays_zip(
            transform(split("text", pattern), length).alias("gap"),
            _extract_matches(col("text"), pattern).alias("value"),
        )
        for pattern in patterns
    ]
    matches = texts.select(
        "text_key", posexplode(array(*match_arrays)).alias("priority", "pieces")
    )
    matches = matches.select("text_key", "priority", posexplode("pieces")).where(
        "col.value IS NOT NULL"
    )
    running_window = (
        Window.partitionBy("text_key", "priority")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("col.gap") + length("col.value")).over(running_window).cast("int")
    with_offsets = matches.select("text_key", "priority", "col.value", end.alias("end"))
    return with_offsets.withColumn("start", col("end") - length("value"))


def _find_entity_mentions(pii_texts: DataFrame) -> DataFrame:
    matches = _locate_matches(pii_texts, [kind.pattern for kind in ENTITY_KINDS])
    kind_names = (
        when(col("priority") == priority, when(kind.is_valid(col("value")), kind.name))
        for priority, kind in enumerate(ENTITY_KINDS)
    )
    valid = matches.withColumn("kind", coalesce(*kind_names)).where("kind IS NOT NULL")
    return valid.withColumn("replacement", format_string("[%s]", upper("kind")))


def _normalise_term(word: Column) -> Column:
    return substring(lower(word), 1, MAX_TERM_CHARS)


def _generalise_term(term: Column, disclosure: DisclosureConfig) -> Column:
    return concat(substring(term, 1, disclosure.stem_chars), lit("*"))


def _explode_terms(
    texts: DataFrame, disclosure: DisclosureConfig, *keep_columns: str
) -> DataFrame:
    """Return one row for each distinct lowercased `term` in a text and for each distinct generalisation."""
    terms = texts.withColumn(
        "text",
        transform(
            array_distinct(_extract_matches(col("text"), _TERM_PATTERN)),
            _normalise_term,
        ),
    )
    generalisations = transform("text", lambda term: _generalise_term(term, disclosure))
    return terms.select(
        *keep_columns, explode_outer(array_union("text", generalisations)).alias("term")
    )


def _entity_substrings(value: Column, disclosure: DisclosureConfig) -> Column:
    """Return the terms and generalisations contained in an entity, up to `MAX_TERM_CHARS` characters long.

    Very short substrings match by chance, so a short term must be a whole token of the entity.
    """
    stem_chars = disclosure.stem_chars

    def extract_substrings(token: Column) -> Column:
        def substrings_at(start: Column) -> Column:
            lengths = sequence(
                lit(stem_chars), least(length(token) - start + 1, lit(MAX_TERM_CHARS))
            )
            return transform(
                lengths,
                lambda n: concat_ws(
                    "", substr(token, start, n), when(n == stem_chars, "*")
                ),
            )

        substrings = flatten(
            transform(sequence(lit(1), length(token) - stem_chars + 1), substrings_at)
        )
        whole_token = array(substr(token, lit(1), lit(MAX_TERM_CHARS)).cast("string"))
        return when(length(token) < stem_chars, whole_token).otherwise(
            concat(whole_token, substrings)
        )

    # Entities are ASCII, so slice them as binary to avoid scanning the characters before each offset.
    tokens = array_union(
        *(
            _extract_matches(value, pattern)
            for pattern in (_TERM_PATTERN, "[a-z]+|[0-9]+")
        )
    ).cast("array<binary>")
    return array_distinct(flatten(transform(tokens, extract_substrings)))


def _group_entities(pii_texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return (text_key, copies, value, entity, n_entity, widest) for each entity in each text.

    `n_entity` is the entity's document frequency, and `widest` is the key of its text with the most distinct terms.
    Entities found in exactly the same texts have the same statistics, so a duplicated address list counts as one.
    """
    text_entities = entities.select(
        "text_key", "kind", lower("value").alias("value")
    ).distinct()
    text_entities = text_entities.join(
        pii_texts.select("text_key", "copies", "width"), "text_key"
    )
    return with_group_totals(
        text_entities,
        ["kind", "value"],
        entity=struct(*(bit_xor(xxhash64(lit(salt), "text_key")) for salt in range(2))),
        n_entity=F.sum("copies"),
        widest=F.max(struct("width", "text_key"))["text_key"],
    )


def _count_co_occurrences(
    text_entities: DataFrame, terms: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return (entity, n_entity, term, n_both, n_texts, is_part) for every pair that could show an association.

    A candidate term is either part of the entity or co-occurs with it in at least two texts, one of which
    is not the `widest`. The widest text is therefore checked only for these candidates, which avoids
    joining a long list of entities to all of its own terms.
    """
    entity_columns = ["entity", "n_entity", "widest"]
    context_terms = (
        text_entities.where("text_key <> widest")
        .select("text_key", *entity_columns)
        .distinct()
        .join(terms, "text_key")
    )
    substrings = text_entities.where("text_key = widest").withColumn(
        "term", explode(_entity_substrings(col("value"), disclosure))
    )
    substrings = substrings.selectExpr(*entity_columns, "term", "true AS is_part")
    candidates = aggregate(
        context_terms.unionByName(substrings, allowMissingColumns=True),
        [*entity_columns, "term"],
        n_both=F.sum("copies"),
        n_texts=count("copies"),
        is_part=count("is_part") > 0,
    )
    joined = skew_aware_join(
        candidates,
        terms.withColumnRenamed("text_key", "widest"),
        ["widest", "term"],
        "left",
    )
    totals = {
        "n_both": "zeroifnull(n_both) + zeroifnull(copies)",
        "n_texts": "n_texts + int(copies IS NOT NULL)",
    }
    return joined.withColumns(
        {name: expr(total) for name, total in totals.items()}
    ).where("n_texts > 0")


def _find_disclosing_terms(
    texts: DataFrame, co_occurrences: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return (entity, term, is_proven) for disclosing terms. `is_proven` means co-occurrence alone is enough evidence."""
    counts = skew_aware_join(
        co_occurrences,
        aggregate(_explode_terms(texts, disclosure), ["term"], n_term=count("*")),
        ["term"],
    )
    information = log2(texts.count() / col("n_entity"))
    pmi = information + log2(col("n_both") / col("n_term"))
    evidence = pmi * col("n_texts")
    scored = counts.withColumn(
        "is_proven",
        (evidence >= disclosure.min_evidence_bits) & (evidence > information),
    )
    disclosing_terms = scored.where(pmi > disclosure.max_share * information).where(
        "is_part OR is_proven"
    )
    return disclosing_terms.select("entity", "term", "is_proven")


def _find_term_mentions(
    pii_texts: DataFrame, terms_to_redact: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    stems = terms_to_redact.selectExpr(
        "text_key", "term AS stem", "true AS stem_reveals"
    )
    terms_with_stems = terms_to_redact.withColumn(
        "stem", _generalise_term(col("term"), disclosure)
    )
    terms_with_stems = terms_with_stems.join(stems, ["text_key", "stem"], "left")
    matches = _locate_matches(
        pii_texts.join(terms_to_redact, "text_key", "left_semi"), [_TERM_PATTERN]
    )
    mentions = matches.withColumn("term", _normalise_term(col("value"))).join(
        terms_with_stems, ["text_key", "term"]
    )
    can_generalise = col("stem_reveals").isNull() & (
        length("value") > disclosure.stem_chars
    )
    return mentions.select(
        "text_key",
        "value",
        "start",
        "end",
        lit(len(ENTITY_KINDS)).alias("priority"),
        when(can_generalise, GENERALISED).otherwise(REMOVED).alias("kind"),
        when(can_generalise, _generalise_term(col("value"), disclosure))
        .otherwise("[REMOVED]")
        .alias("replacement"),
    )


def _build_spans(mentions: DataFrame) -> DataFrame:
    """Collect sorted spans per text, dropping terms that overlap an entity. `free` is the maximum end of preceding spans."""
    forward_window = Window.partitionBy("text_key").orderBy("start", "priority")
    reverse_window = Window.partitionBy("text_key").orderBy(
        desc("start"), desc("priority")
    )
    preceding_window = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    is_entity = col("priority") < len(ENTITY_KINDS)
    overlaps = (
        F.max(when(is_entity, col("end"))).over(forward_window) > col("start")
    ) | (F.min(when(is_entity, col("start"))).over(reverse_window) < col("end"))
    spans = mentions.withColumn(
        "stays", is_entity | ~coalesce(overlaps, lit(False))
    ).where("stays")
    spans = spans.withColumn(
        "free", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    span = struct("start", "priority", "kind", "end", "free", "replacement")
    return aggregate(spans, ["text_key"], spans=sort_array(collect_list(span)))


def _redact_spans() -> Column:
    """Return the text with its spans replaced. Slicing a character array avoids rescanning the text for every span."""
    return expr(
        """if(spans IS NULL, text, transform(array(split(text, '')), chars -> concat(
        array_join(transform(spans, span -> concat(
            array_join(slice(chars, span.free + 1, greatest(span.start - span.free, 0)), ''),
            if(span.end > span.free, span.replacement, ''))), ''),
        substring(text, array_max(spans.end) + 1)))[0])"""
    )
