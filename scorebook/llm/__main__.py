"""Run a predefined corpus query on a folder with `documents`, `labels` and `embeddings` tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorebook.llm import queries
from scorebook.session import build_session

QUERIES = (
    queries.token_counts,
    queries.bpe_round_trip,
    queries.line_dedup,
    queries.substring_dedup,
    queries.minhash_near_dedup,
    queries.embedding_near_dedup,
    queries.personal_data,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.source_mix,
    queries.periodic_runs,
    queries.language_id,
    queries.phrase_collocations,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus")
        subparser.add_argument("output", help="a new Parquet folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
