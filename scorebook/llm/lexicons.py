"""Find missing and misleading terms in labeling function lexicons using (doc_id, text, label) examples.

All counting runs in Spark over (example, term) rows. Only the selected terms are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from scorebook.llm.blocks import SMALL_BLOCK_BYTES, map_blocks
from scorebook.llm.voters import LabelingFunctions, extract_terms, find_term_contexts
from scorebook.llm.workspace import Stage
from scorebook.operators.groups import aggregate, skew_aware_join

# The model's terms are sent to every task, so larger term lists are rejected.
MAX_TERM_BYTES = 16 << 20
# Maximum number of candidate terms to broadcast (as hashes) to avoid shuffling non-candidates.
MAX_BROADCAST_TERMS = 2_000_000
# Extracting all words, stems and bigrams from a block takes about 70 times the memory of its text.
TERM_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for treating a term as evidence of a label.

    Of the distinct texts containing the term, at least `min_support` must have the label, and they must
    make up a fraction of at least `min_precision`.
    """

    min_support: int = 3
    min_precision: float = 0.75

    def suffices(self, support: str, negatives: str) -> Column:
        return expr(
            f"{support} >= greatest({self.min_support}, {self.min_precision} * ({support} + {negatives}))"
        )


def refine_voters(
    examples: DataFrame,
    voters: LabelingFunctions,
    thresholds: EvidenceThresholds,
    stage: Stage,
) -> LabelingFunctions:
    """Return the labeling functions adjusted for non-toxic uses of their terms in `examples`.

    A bigram such as `garbage collector` becomes an exception. A term that is mostly non-toxic even
    outside such bigrams moves to the `ambiguous` lexicon, so its votes are weighted separately.
    """
    label_sums = {"toxic": F.sum("label"), "clean": F.sum(1 - col("label"))}
    schema = "doc_id bigint, label double, term string, before string, after string"
    contexts = stage(
        map_blocks(
            examples, partial(_list_term_contexts, voters), schema, SMALL_BLOCK_BYTES
        ).distinct()
    )
    bigrams = (
        contexts.selectExpr("doc_id", "label", "explode(array(before, after)) AS term")
        .dropna()
        .distinct()
    )
    clean_bigrams = stage(
        aggregate(bigrams, ["term"], **label_sums)
        .where(thresholds.suffices("clean", "toxic"))
        .select("term")
    )
    exceptions = _collect_sorted_terms(clean_bigrams)
    for context_col in ("before", "after") if exceptions else ():
        contexts = skew_aware_join(
            contexts, clean_bigrams.toDF(context_col), [context_col], "left_anti"
        )
    term_counts = aggregate(
        contexts.select("doc_id", "label", "term").distinct(), ["term"], **label_sums
    )
    ambiguous = {
        row.term
        for row in term_counts.where(
            f"clean >= {thresholds.min_support} AND clean > toxic"
        ).collect()
    }
    lexicons = {
        name: [term for term in terms if term not in ambiguous]
        for name, terms in voters.lexicons.items()
    }
    refined = replace(
        voters,
        lexicons=lexicons,
        exceptions=[*dict.fromkeys([*voters.exceptions, *exceptions])],
    )
    return refined.with_lexicons({"ambiguous": sorted(ambiguous)})


def mine_terms(
    examples: DataFrame,
    voters: LabelingFunctions,
    thresholds: EvidenceThresholds,
    stage: Stage,
) -> list[str]:
    """Return a sorted list of new words, stems and bigrams that independently indicate toxicity.

    Each toxic example is attributed to one *cause*: an existing labeling function match, or else its
    highest-scoring term. A term is selected if it is the cause of enough examples. A word is also selected
    if it has enough support after excluding the examples attributed to its most frequent other cause.
    This filters out the benign words of a toxic text that has many near-duplicates.
    """
    schema = "doc_id bigint, label double, known_cause string, term string"
    toxic_terms = stage(
        map_blocks(
            examples.where("label >= 0.5"),
            partial(_list_terms, voters),
            schema,
            TERM_BLOCK_BYTES,
        )
    )
    occurrences = stage(
        skew_aware_join(
            toxic_terms,
            _find_discriminative_terms(examples, toxic_terms, thresholds, stage),
            ["term"],
        )
    )
    # Break score ties by generality: prefer stems to words, and words to bigrams.
    # Among stems, prefer longer ones, which risk fewer false positives.
    tiebreaker = "CASE WHEN term LIKE '%*' THEN length(term) WHEN term LIKE '% %' THEN -1 ELSE 0 END"
    best_cause = expr(
        f"max_by(coalesce(known_cause, term), (round(toxic - 2 * clean, 6), {tiebreaker}, term))"
    )
    attributed = occurrences.join(
        aggregate(occurrences, ["doc_id"], cause=best_cause), "doc_id"
    )
    support_by_cause = aggregate(
        attributed, ["term", "clean", "cause"], support=F.sum("label")
    )
    term_support = aggregate(
        support_by_cause,
        ["term", "clean"],
        as_cause=expr("sum(if(cause = term, support, 0))"),
        unshared=expr("sum(support) - max(if(cause = term, 0, support))"),
    )
    is_word = ~col("term").rlike("[* ]")
    selected = term_support.where(
        thresholds.suffices("as_cause", "clean")
        | is_word & thresholds.suffices("unshared", "clean")
    )
    return sorted(
        set(_collect_sorted_terms(stage(selected.select("term")))) - set(voters.terms)
    )


def _find_discriminative_terms(
    examples: DataFrame, held: DataFrame, thresholds: EvidenceThresholds, stage: Stage
) -> DataFrame:
    """Return (term, toxic, clean) for terms that meet the support and precision thresholds for toxicity."""
    frequent = stage(
        aggregate(held, ["term"], toxic=F.sum("label")).where(
            col("toxic") >= thresholds.min_support
        )
    )
    clean_counts = map_blocks(
        examples.where("label < 1"),
        _count_non_toxic_terms,
        "term string, clean double",
        TERM_BLOCK_BYTES,
    )
    if frequent.count() <= MAX_BROADCAST_TERMS:
        term_hashes = broadcast(frequent.select(xxhash64("term").alias("key")))
        clean_counts = clean_counts.join(
            term_hashes, xxhash64("term") == col("key"), "left_semi"
        )
    combined = frequent.unionByName(clean_counts, allowMissingColumns=True).fillna(0)
    totals = aggregate(combined, ["term"], toxic=F.sum("toxic"), clean=F.sum("clean"))
    return totals.where(thresholds.suffices("toxic", "clean"))


def _collect_sorted_terms(terms: DataFrame) -> list[str]:
    if (
        terms.selectExpr("zeroifnull(sum(octet_length(term)))").first()[0]
        > MAX_TERM_BYTES
    ):
        raise ValueError(
            f"the examples yield over {MAX_TERM_BYTES} bytes of terms; ask for more support"
        )
    return sorted(terms.toArrow()["term"].to_pylist())


def _list_term_contexts(voters: LabelingFunctions, block: pa.RecordBatch) -> dict:
    row_indices, columns = find_term_contexts(block["text"], voters.terms)
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "label": block["label"].take(row_indices),
        **columns,
    }


def _list_terms(voters: LabelingFunctions, block: pa.RecordBatch) -> dict:
    terms = extract_terms(block["text"])
    matches = voters.signs_in(block["text"])
    last_matches = pa.array(
        np.append(0, matches.values)[matches.offsets[1:]], mask=matches.lengths == 0
    )
    metadata = block.select(["doc_id", "label"]).append_column(
        "known_cause", last_matches.cast(pa.string())
    )
    rows = metadata.take(terms.codes.owners).append_column(
        "term", terms.vocabulary.take(terms.codes.values)
    )
    return dict(zip(rows.schema.names, rows.columns))


def _count_non_toxic_terms(block: pa.RecordBatch) -> dict:
    terms = extract_terms(block["text"])
    weights = 1 - block["label"].to_numpy()[terms.codes.owners]
    return {
        "term": terms.vocabulary,
        "clean": np.bincount(terms.codes.values, weights, len(terms.vocabulary)),
    }
