"""The test SparkSession, with helpers for config overrides, query plans and shuffle metrics."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import build_session

# The tests run thousands of tiny jobs, which do not benefit from the optimising JIT or a large young generation.
LIGHTWEIGHT_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn192m"
)


def create_local_session() -> SparkSession:
    """Create a local session with a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": LIGHTWEIGHT_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def run_side_by_side(
    queries: Mapping[str, Callable], spark: SparkSession, folder: str
) -> Iterator[dict[str, Future]]:
    """Yield futures of Arrow tables, keyed by query name. Small queries are latency-bound, so they run concurrently."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(lambda query_fn: query_fn(spark, folder).toArrow(), query)
            for name, query in queries.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of every query executed in the block."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return _as_list(
            spark, spark._jsparkSession.sharedState().statusStore().executionsList()
        )

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    plans = []
    with settings_changed(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action` with automatic broadcast joins disabled."""

    def get_total_shuffle_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executors = _as_list(spark, spark._jsc.sc().statusStore().executorList(True))
        return sum(executor.totalShuffleWrite() for executor in executors)

    baseline_bytes = get_total_shuffle_bytes()
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    return get_total_shuffle_bytes() - baseline_bytes


def _as_list(spark: SparkSession, scala_sequence) -> list:
    return list(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_sequence)
    )
