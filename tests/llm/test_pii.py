"""Test PII entity spans against Python regexes, and the additional spans redacted by the disclosure threshold.

All addresses, numbers and names are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest

from scorebook.llm import queries
from scorebook.llm.pii import DisclosureConfig, sanitise
from tests.llm.support import corpus
from tests.support.compare import assert_rows_equal, read_table_rows, collect_tuples
from tests.support.spark import plan_of, measure_shuffle_bytes

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_entity_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def find_revealing_terms(texts: list[str], config: DisclosureConfig) -> dict[str, set]:
    """Return the terms and generalisations to redact in each text by scoring every entity against every term."""
    text_counts = Counter(texts)
    texts_by_entity = defaultdict(set)
    entity_groups = defaultdict(list)
    revealing = defaultdict(set)
    words = {text: re.findall(r"[^\W_]+", text.lower()) for text in text_counts}
    terms = {
        text: {*words[text], *(f"{word[:3]}*" for word in words[text])}
        for text in text_counts
    }
    for text in text_counts:
        for span in find_entity_spans(text):
            texts_by_entity[
                span["kind"], text[span["start"] : span["end"]].lower()
            ].add(text)
    for (_, value), entity_texts in texts_by_entity.items():
        entity_groups[frozenset(entity_texts)].append(value)
    doc_freq = Counter(term for text in texts for term in terms[text])
    for entity_texts, group in entity_groups.items():
        parts = [
            part
            for pattern in ("[a-z0-9]+", "[a-z]+|[0-9]+")
            for part in re.findall(pattern, " ".join(group))
        ]
        self_information = math.log2(
            len(texts) / sum(text_counts[text] for text in entity_texts)
        )
        for term in set().union(*(terms[text] for text in entity_texts)):
            cooccurrences = [text for text in entity_texts if term in terms[text]]
            pmi = self_information + math.log2(
                sum(text_counts[text] for text in cooccurrences) / doc_freq[term]
            )
            is_entity_part = (
                term.strip("*") in " ".join(parts) if len(term) > 3 else term in parts
            )
            has_evidence = (
                self_information < pmi * len(cooccurrences) >= config.min_evidence_bits
            )
            if pmi > config.max_share * self_information and (
                is_entity_part or has_evidence
            ):
                for text in (
                    text_counts if has_evidence and config.everywhere else cooccurrences
                ):
                    revealing[text].add(term)
    return revealing


@pytest.mark.parametrize(
    "rule", [DisclosureConfig(0.83, 12), DisclosureConfig(0.61, 9, everywhere=True)]
)
def test_disclosure_spans_match_reference_on_random_corpora(spark, rule):
    rng = random.Random(rule.min_evidence_bits)
    texts = []
    names = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(150)]
    for _ in range(250):
        words = rng.choices(["the", "of", "7", *names[:20]], k=4)
        for person in rng.sample(range(len(names) - 1), rng.choice([0, 1, 1, 1, 2, 6])):
            identifiers = [
                f"x{names[person]}{person}@h.test",
                f"10.0.0.{person}",
                names[person].title(),
                names[person + 1],
            ]
            words += rng.sample([*identifiers, str(person)], rng.randint(1, 4))
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 3])

    revealing = find_revealing_terms(texts, rule)
    expected = []
    for doc_id, text in enumerate(texts):
        for word in re.finditer(r"[^\W_]+", text):
            overlaps_entity = any(
                span["start"] < word.end() and word.start() < span["end"]
                for span in find_entity_spans(text)
            )
            if word[0].lower() in revealing[text] and not overlaps_entity:
                can_generalise = (
                    len(word[0]) > 3
                    and f"{word[0][:3].lower()}*" not in revealing[text]
                )
                expected.append(
                    (
                        doc_id,
                        "generalised" if can_generalise else "removed",
                        *word.span(),
                    )
                )
    assert (
        min(
            Counter(row[1] for row in expected)[kind]
            for kind in ("generalised", "removed")
        )
        > 10
    )
    spans_df = sanitise(corpus(spark, enumerate(texts)), rule).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(spans_df.where("kind IN ('generalised', 'removed')"), expected)


def test_shuffle_size_scales_linearly_with_address_count(spark):
    def sanitise_list(length: int) -> None:
        addresses = [f"member{i}@example.test" for i in range(length)]
        texts = [" ".join(addresses), *(f"write to {address}" for address in addresses)]
        assert_rows_equal(
            sanitise(corpus(spark, enumerate(texts))).selectExpr("sum(size(spans))"),
            [(2 * length,)],
        )

    small_bytes, large_bytes = (
        measure_shuffle_bytes(spark, partial(sanitise_list, length))
        for length in (10_000, 20_000)
    )
    assert large_bytes < 2.4 * small_bytes


def test_detects_entities_in_edge_case_and_random_texts(spark):
    rng = random.Random(7)
    parts = [
        *"a@.-+ (01😀\n",
        "B_",
        "25",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "1.2.3",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+4111111111111111@x.y",
        "1.2.3.4@5.6.7.8",
    ]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    rows = [*enumerate(texts), (2, texts[2]), (2, "x@y.z"), (None, "+1 (555) 010-0199")]
    result_df = sanitise(corpus(spark, rows))
    assert not re.search("Python|Pandas|Arrow", plan_of(result_df))
    entities_df = result_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind NOT IN ('generalised', 'removed'))"
    )
    assert_rows_equal(
        entities_df, [(doc_id, find_entity_spans(text)) for doc_id, text in rows]
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "1 " * 100_000,
        "é a@b.c " * 20_000,
    ]
    result_df = sanitise(corpus(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)", "length(text)"
    )
    assert_rows_equal(
        result_df,
        [
            (0, 0, 300_000),
            (1, 0, 300_002),
            (2, 1, 7),
            (3, 0, 200_000),
            (4, 20_000, 200_000),
        ],
    )


def test_identifying_terms_are_generalised_or_removed(spark):
    texts = [f"the quiet report of day {i} is here" for i in range(200)]
    texts += [
        f"😀 Quillfeather of Zzyzx is here: quillfeather@example.test, day {i}"
        for i in range(5)
    ]
    texts += [
        "a lone Wobbleton at 10.0.0.1@example.test",
        "Quillfeather alone",
        *["copied Yonderby 10.0.0.2"] * 9,
    ]
    results = {
        doc_id: (spans, text)
        for doc_id, spans, text in collect_tuples(
            sanitise(corpus(spark, enumerate(texts)))
        )
    }
    assert all(results[doc_id] == ([], texts[doc_id]) for doc_id in [*range(200), 206])
    assert results[202][1] == "😀 Qui* of [REMOVED] is here: [EMAIL], day 2"
    spans = [tuple(span.values()) for span in results[202][0]]
    assert spans == [("generalised", 2, 14), ("removed", 18, 23), ("email", 33, 58)]
    assert results[205][1] == "a lone Wobbleton at [EMAIL]"
    assert results[207][1] == "copied Yonderby [IP]"


def test_protects_entities_in_only_one_or_two_distinct_texts(spark):
    cases = [
        (
            "Reenorin met Wobbleton: reenorin.02@example.test",
            "Ree* met Wobbleton: [EMAIL]",
        ),
        ("Zzyzx, for example: jzzyzx7@example.test", "[REMOVED], for example: [EMAIL]"),
        ("the 0199 of +1 (555) 010-0199", "the [REMOVED] of [PHONE]"),
        ("Reedwhistle is at 10.0.0.3", "Ree* is at [IP]"),
        ("10.0.0.3 is Reedwhistle", "[IP] is Ree*"),
        *[("Reeveley of Yonderby: reeveley@example.test", "Ree* of Yonderby: [EMAIL]")]
        * 1000,
    ]
    cases += [
        (f"for example the reel of day {i % 90} is at hand",) * 2 for i in range(2000)
    ]
    result_df = sanitise(corpus(spark, enumerate(text for text, _ in cases)))
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        list(enumerate(redacted for _, redacted in cases)),
    )


def test_empty_corpus(spark):
    assert_rows_equal(sanitise(corpus(spark, [])), [])


def test_query_on_realistic_documents(spark, sample_dir):
    results = {
        row[0]: row[1:]
        for row in collect_tuples(queries.personal_data(spark, sample_dir))
    }
    for row in read_table_rows(sample_dir, "documents"):
        *counts, digest, spans = results.pop(row["doc_id"])
        entity_spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in find_entity_spans(row["text"])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in entity_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(entity_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(PATTERNS))
        ] == entity_spans
        assert entity_spans or not spans
    assert not results
