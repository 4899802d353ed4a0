"""Build a small sample warehouse of whole matches for testing reports."""

from __future__ import annotations

from scorebook.operators.sampling import stratified_sample
from scorebook.tables import INNINGS, MATCHES, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.scratch import staged
from scorebook.warehouse.warehouse import Warehouse

STRATA = ("gender", "match_type")

# The number of source matches that each sampled match represents.
SAMPLE_WEIGHTS = Table(
    "sample_weights", {"match_id": "string", "weight": "double"}, key=("match_id",)
)


def write_sample(
    source: CoreTables, target: Warehouse, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write a sample of matches, stratified by gender and match type, and all their deliveries to a new warehouse."""
    target.require_unused()
    sampled = stratified_sample(
        source.matches.select("match_id", *STRATA), STRATA, "match_id", fraction, seed
    )
    with staged(sampled, "sample") as staged_sample:
        rows_by_table = {
            table: source.read(table).join(staged_sample, "match_id", "left_semi")
            for table in (MATCHES, INNINGS)
        }
        target.append({**rows_by_table, SAMPLE_WEIGHTS: staged_sample})
