"""Near-duplicate detection with fast similarity sketches, LSH banding, and exact verification on full shingle sets.

Candidates are documents that share an LSH bucket. Candidate pairs are never materialized. Buckets with
overlapping documents form a *cluster*; each candidate's text is shuffled once to each of its clusters, and
a task verifies a bounded block of a cluster and returns only a spanning forest of its similarity graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from scorebook.llm.blocks import (
    SMALL_BLOCK_BYTES,
    RaggedArray,
    EncodedTexts,
    block_slices,
    hash_pairs,
    map_blocks,
    number_pairs,
)
from scorebook.llm.components import merge_labels, connected_components
from scorebook.llm.corpus import select_texts
from scorebook.llm.sketches import band_keys, compute_sketches, build_shingle_sets
from scorebook.llm.workspace import Stage, materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join, top_n_per_group

# Number of documents replicated to every block of a split cluster, to connect components across blocks.
NUM_PROBES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 5 in ten million at exactly
    80% similarity, and 1 in ten billion at 85%. A block is limited to roughly `block_bytes` of text and
    `block_documents` documents; neither setting affects recall.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    seed: int = 0
    block_bytes: int = 2 << 20
    block_documents: int = 512

    def sketch(self, block: pa.RecordBatch) -> dict:
        shingle_sets = self.hashed_sets(block["text"])
        keys = band_keys(
            compute_sketches(shingle_sets, self.bands * self.band_rows, self.seed),
            self.bands,
        )
        return {
            "doc_id": block["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_sets[i].tobytes())
                for i in range(len(block))
            ],
            "buckets": RaggedArray(
                keys.ravel(), np.full(len(block), self.bands)
            ).to_arrow(),
        }

    def shingle_holders(self, block: pa.RecordBatch) -> dict:
        """Return the row count and minimum row id for each (cluster, shingle)."""
        shingle_sets = self.hashed_sets(block["text"])
        shingle_rows = pa.table(
            block.select(["cluster", "row"]).take(shingle_sets.owners)
        )
        shingle_rows = shingle_rows.append_column(
            "shingle", pa.array(shingle_sets.values.view(np.int64))
        )
        counts = shingle_rows.group_by(
            ["cluster", "shingle"], use_threads=False
        ).aggregate([("row", "min"), ("row", "count")])
        return dict(
            counts.rename_columns({"row_min": "row", "row_count": "times"}).to_pandas()
        )

    def verify(self, members: pa.Table) -> pa.Table:
        """Compare queries (`asks`) with targets (`answers`) that share a bucket, and return a spanning forest.

        Edges connect the components of matching members. Shingles get unique ids instead of hashes, so results
        are exact. Pairs already in the same `component`, from the input or from earlier matches, are skipped.
        """
        members = members.combine_chunks().to_batches()[0]
        components, is_query, is_target = (
            members[name].to_numpy(False) for name in ("component", "asks", "answers")
        )
        words = EncodedTexts.of(pc.ascii_lower(members["text"]))
        shingles = _IntersectionCounter(
            build_shingle_sets(words.codes, self.shingle_words, number_pairs)
        )
        buckets = _IntersectionCounter(RaggedArray.from_arrow(members["buckets"]))
        _, first_indices, inverse = np.unique(
            components, return_index=True, return_inverse=True
        )
        labels = first_indices[inverse]
        is_pending = is_target.copy()
        for query in np.flatnonzero(is_query):
            is_pending[query] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[query]))
            if len(candidates):
                candidates = candidates[buckets.common(query, candidates) > 0]
                overlap = shingles.common(query, candidates)
                matches = candidates[
                    100 * overlap
                    >= self.percent
                    * (shingles.sizes[query] + shingles.sizes[candidates] - overlap)
                ]
                merge_labels(labels, matches, np.full(len(matches), query))
        is_merged = components != components[labels]
        return pa.table(
            {"node": components[is_merged], "other": components[labels[is_merged]]}
        )

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(
            EncodedTexts.of(pc.ascii_lower(texts)).hashes(),
            self.shingle_words,
            hash_pairs,
        )


class _IntersectionCounter:
    """Computes intersection sizes between one set and several others."""

    def __init__(self, sets: RaggedArray):
        codes, uniques = pd.factorize(sets.values)
        self.sizes = sets.lengths
        self._shared = RaggedArray(codes, sets.lengths).where(
            np.bincount(codes)[codes] > 1
        )
        self._marked = np.zeros(len(uniques), bool)

    def common(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        other_sets = self._shared.take(other_indices)
        self._marked[self._shared[index]] = True
        counts = other_sets.sums(self._marked[other_sets.values])
        self._marked[self._shared[index]] = False
        return counts


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row, keeping the smallest id in each component.

    A document's shingles are its distinct word n-grams after ASCII lowercasing; a text shorter than n words
    is a single shingle. Two documents match if their Jaccard similarity reaches the threshold. Identical
    shingle sets are deduplicated first, so a group of exact duplicates yields only one candidate.

    A null or wordless text has no shingles and no matches. Rows with the same id are treated as one
    document with the union of their matches. A row with a null id has no matches and no component, and
    is kept. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "near-duplicates") as stage:
        schema = "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
        sketches = stage(
            map_blocks(texts, similarity.sketch, schema, SMALL_BLOCK_BYTES)
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        id_range_aggs = {"other": F.min("doc_id"), "last": F.max("doc_id")}
        representatives = stage(
            aggregate(
                valid_sketches,
                ["fingerprint"],
                **id_range_aggs,
                buckets=first("buckets"),
            )
        )
        duplicate_groups = representatives.where("other < last").select(
            "fingerprint", "other"
        )
        copies = skew_aware_join(
            valid_sketches.selectExpr("doc_id AS node", "fingerprint"),
            duplicate_groups,
            ["fingerprint"],
        )

        memberships = _assign_clusters(
            representatives.selectExpr("other AS doc_id", "buckets"), stage
        )
        members = stage(texts.join(memberships.hint("shuffle_hash"), "doc_id"))
        components = _find_components(
            members, copies.select("node", "other"), similarity, stage
        )
        labelled = sketches.join(components, "doc_id", "left")
        labelled = labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        return materialize_result(
            labelled.withColumn("kept", expr("doc_id <=> component_id")),
            "near-duplicates",
        )


def _assign_clusters(representatives: DataFrame, stage: Stage) -> DataFrame:
    """Return (doc_id, cluster, buckets) for buckets that contain more than one document.

    A bucket's pivot is its smallest doc_id, and its cluster is the smallest pivot among that document's
    buckets. This single propagation step groups the buckets of near-duplicates without chaining through
    random collisions, as connected components would.
    """
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    pivots = aggregate(
        doc_buckets, ["bucket"], pivot=F.min("doc_id"), last=F.max("doc_id")
    ).where("pivot < last")
    doc_pivots = skew_aware_join(doc_buckets, pivots.hint("shuffle_hash"), ["bucket"])
    doc_pivots = aggregate(
        doc_pivots.repartition("doc_id"),
        ["doc_id", "pivot"],
        buckets=collect_set("bucket"),
    )
    doc_pivots = stage(
        doc_pivots.withColumn(
            "smallest", F.min("pivot").over(Window.partitionBy("doc_id"))
        )
    )
    clusters = doc_pivots.where("doc_id = pivot").selectExpr(
        "pivot", "smallest AS cluster"
    )
    # Partition by doc_id alone so the result can be joined to the texts without another shuffle.
    memberships = skew_aware_join(doc_pivots, clusters, ["pivot"]).repartition("doc_id")
    return aggregate(
        memberships, ["doc_id", "cluster"], buckets=flatten(collect_list("buckets"))
    )


def _find_components(
    members: DataFrame, copies: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return (doc_id, component) from the exact-duplicate edges in `copies` and the similar pairs within buckets.

    A large cluster is split into blocks that are verified independently, each with a copy of the probes.
    This connects a near-duplicate group of any size in linear time. Members left outside the cluster's
    largest component are then verified against all possible matches, so the split does not affect results.
    """
    weight = greatest(
        octet_length("text") / similarity.block_bytes,
        lit(1 / similarity.block_documents),
    )
    members = members.withColumn("weight", weight)
    large_clusters = stage(
        aggregate(members, ["cluster"], n_blocks=ceil(F.sum("weight"))).where(
            "n_blocks > 1"
        )
    )
    initial_columns = {
        "component": col("doc_id"),
        "asks": lit(True),
        "answers": lit(True),
    }
    all_members = skew_aware_join(members, large_clusters, ["cluster"], "left")
    split_members = skew_aware_join(members, large_clusters, ["cluster"])
    probes = top_n_per_group(
        split_members, ["cluster"], [xxhash64("doc_id")], NUM_PROBES
    ).drop("place")
    assignments = all_members.withColumn(
        "block", _assign_block("n_blocks")
    ).unionByName(probes.withColumn("block", _explode_block_ids("n_blocks")))
    edges = _verify(
        assignments.withColumns(initial_columns), ["cluster", "block"], similarity
    )
    components = connected_components(edges.union(copies), stage).withColumnRenamed(
        "node", "doc_id"
    )
    if large_clusters.isEmpty():
        return components

    split_members = split_members.drop("n_blocks").join(components, "doc_id", "left")
    split_members = split_members.withColumns(
        {
            "component": coalesce("component", "doc_id"),
            "row": monotonically_increasing_id(),
        }
    )
    component_edges = _link_unmatched_members(
        stage(_with_slack(stage(split_members), similarity)), similarity, stage
    )
    merged = connected_components(component_edges, stage)
    relabelled = skew_aware_join(
        components, merged.toDF("component", "final"), ["component"], "left"
    )
    newly_linked = merged.toDF("doc_id", "component").join(
        components, "doc_id", "left_anti"
    )
    return relabelled.select(
        "doc_id", coalesce("final", "component").alias("component")
    ).union(newly_linked)


def _link_unmatched_members(
    members: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Verify members outside their cluster's largest component against all possible matches, one block pair at a time.

    Two documents can match only if their slacks sum to at least 0. This prunes any number of texts that
    share a template but have too much unique content. Unmatched members with non-negative slack
    (`is_eager`) get separate blocks, because only they can match members with negative slack.
    """
    # Choose the largest component by integer counts so the choice is deterministic across task retries.
    component_stats = aggregate(
        members, ["cluster", "component"], size=F.count("*"), most=F.max("slack")
    )
    cluster_stats = aggregate(
        component_stats,
        ["cluster"],
        main=F.max(struct("size", "component")),
        most=F.max("most"),
    )
    unmatched = skew_aware_join(members, cluster_stats, ["cluster"]).where(
        "component <> main.component AND slack + most >= 0"
    )
    unmatched = stage(
        unmatched.drop("main", "most").withColumn("is_eager", col("slack") >= 0)
    )
    group_keys = ["cluster", "is_eager"]

    unmatched_stats = aggregate(
        unmatched, group_keys, most=F.max("slack"), n_stray_blocks=ceil(F.sum("weight"))
    )
    candidates = stage(
        skew_aware_join(members, unmatched_stats, ["cluster"])
        .where("slack + most >= 0")
        .drop("most")
    )
    block_counts = stage(
        aggregate(
            candidates,
            group_keys,
            n_blocks=ceil(F.sum("weight")),
            n_stray_blocks=F.max("n_stray_blocks"),
        )
    )
    queries = skew_aware_join(unmatched, block_counts, group_keys).withColumn(
        "block", _explode_block_ids("n_blocks")
    )
    targets = skew_aware_join(
        candidates.drop("n_stray_blocks"), block_counts, group_keys
    ).withColumn("stray_block", _explode_block_ids("n_stray_blocks"))
    assignments = queries.withColumns(
        {"stray_block": _assign_block("n_stray_blocks"), "asks": lit(True)}
    ).unionByName(
        targets.withColumns({"block": _assign_block("n_blocks"), "asks": lit(False)})
    )
    return _verify(
        assignments.withColumn("answers", ~col("asks")),
        [*group_keys, "block", "stray_block"],
        similarity,
    )


def _with_slack(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add `slack`: a member's share of the set difference a match allows, minus its shingles unique within the cluster."""

    @arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        chunks = block_slices(texts, SMALL_BLOCK_BYTES)
        return pa.array(
            np.concatenate(
                [similarity.hashed_sets(texts[chunk]).lengths for chunk in chunks]
            )
        )

    schema = "cluster bigint, shingle bigint, row bigint, times bigint"
    shingle_counts = map_blocks(
        members.select("cluster", "row", "text"), similarity.shingle_holders, schema
    )
    unique_shingles = aggregate(
        shingle_counts, ["cluster", "shingle"], row=F.min("row"), times=F.sum("times")
    ).where("times = 1")
    with_counts = members.join(
        aggregate(unique_shingles, ["row"], n_own=F.count("*")), "row", "left"
    )
    slack = (100 - similarity.percent) * count_shingles("text") - (
        100 + similarity.percent
    ) * zeroifnull("n_own")
    return with_counts.withColumn("slack", slack).drop("n_own")


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("doc_id", "cluster"), col(count))


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _verify(
    seats: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    def verify_block(members: pa.Table) -> pa.Table:
        return similarity.verify(members.sort_by("doc_id"))

    seats = seats.select(
        *keys, "doc_id", "component", "asks", "answers", "buckets", "text"
    )
    return seats.groupBy(*keys).applyInArrow(verify_block, "node bigint, other bigint")
