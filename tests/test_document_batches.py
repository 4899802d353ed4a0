"""Tests that loads read whole documents in small Parquet batches and restore the session config afterwards."""

from __future__ import annotations

import pytest

from scorebook.plans.load import LoadReport, load_files
from scorebook.warehouse.warehouse import Warehouse
from tests.support.documents import MATCH_TEXT, create_landings_df
from tests.support.spark import settings_changed

BATCH_SIZE_CONFIG = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.mark.parametrize("chosen, expected", [(None, "128"), ("1000", "1000")])
def test_load_uses_small_batch_size_unless_configured(
    spark, tmp_path, chosen, expected
):
    observed_batch_sizes = []

    class SpyWarehouse(Warehouse):
        def _write_all(self, dfs_by_table, load_id):
            observed_batch_sizes.append(spark.conf.get(BATCH_SIZE_CONFIG))
            super()._write_all(dfs_by_table, load_id)

    with settings_changed(spark, {BATCH_SIZE_CONFIG: expected}):
        if not chosen:
            spark.conf.unset(BATCH_SIZE_CONFIG)
        assert load_files(
            create_landings_df(spark, {"1.json": MATCH_TEXT}),
            SpyWarehouse(spark, tmp_path),
        ) == LoadReport(loaded=1)
        assert (
            observed_batch_sizes == [expected]
            and spark.conf.get(BATCH_SIZE_CONFIG, None) == chosen
        )
