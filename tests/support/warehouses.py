"""Helpers for tests that load documents."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from scorebook.plans.contents import summarize_loaded_matches
from scorebook.plans.queries import LOAD_COLUMNS
from scorebook.tables import MATCHES
from scorebook.warehouse.warehouse import Warehouse
from tests.support import plain_loader


class InterruptedWarehouse(Warehouse):
    """Simulates a partial write: the load with the given ID fails after writing matches but before any child rows."""

    def __init__(self, spark, location, failing_load: int):
        super().__init__(spark, location)
        self.failing_load = failing_load

    def _write_all(self, dfs_by_table, load_id):
        if load_id == self.failing_load:
            super()._write_all({MATCHES: dfs_by_table[MATCHES]}, load_id)
            raise RuntimeError("interrupted")
        super()._write_all(dfs_by_table, load_id)


def write_files(folder: Path, bodies: Mapping[str, str | bytes | None]) -> str:
    folder.mkdir(exist_ok=True)
    for name, body in bodies.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            body.encode() if isinstance(body, str) else body or b""
        )
    return str(folder)


def digests(warehouse: Warehouse) -> DataFrame:
    return summarize_loaded_matches(warehouse).select(*LOAD_COLUMNS)


def expected_digests(documents: dict[str, plain_loader.Document]) -> list[tuple]:
    return [
        (name, *document.digest())
        for name, document in plain_loader.loadable(documents).items()
    ]
