"""Load match documents into a warehouse.

A load selects files by name, parses each once into a staging table, and then writes all warehouse
tables from it concurrently in one atomic commit. Already loaded file names are skipped, so loads are
idempotent. Invalid files are recorded in `rejects` and do not fail the load.
If a concurrent load commits first, this one stores nothing and raises `LoadConflict`.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
)

from scorebook.documents import flatten
from scorebook.documents.parsing import loadable, parse_documents
from scorebook.operators.groups import first_per_group
from scorebook.operators.scans import (
    ROW_POSITION_COLUMNS,
    as_scan,
    first_per_group_in_place,
    with_row_location,
    filter_by_location,
)
from scorebook.plans.faults import find_new_rejects, find_newly_rejected_files
from scorebook.session import document_batches
from scorebook.sources.archives import (
    get_latest_members,
    list_members,
    read_members,
    list_zip_files,
)
from scorebook.sources.folder import listed, paginate_listing, read_page
from scorebook.sources.landings import (
    LANDING_ORDER,
    take_first_files,
    is_document,
    latest_first_order,
    with_digest,
)
from scorebook.tables import (
    INNINGS,
    MATCH_PLAYERS,
    MATCH_SOURCES,
    MATCHES,
    OFFICIALS,
    PLAYERS,
    REJECTED_FILES,
    REJECTS,
    REPLACED_MATCHES,
    Table,
)
from scorebook.warehouse.folder import escape_glob
from scorebook.warehouse.layout import CHUNK
from scorebook.warehouse.plain import PlainTables
from scorebook.warehouse.scratch import (
    staged,
    temporary_location,
    materialize_to_parquet,
)
from scorebook.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIAL_FILE_COUNT = 10
UNREADABLE_ARCHIVE = "unreadable_archive"

# monotonically_increasing_id encodes the task's partition id in the upper bits and the row index in the lower bits.
_ROW_INDEX_BITS = 33
_TASK_ID_SQL = f"shiftright(slot, {_ROW_INDEX_BITS})"
_ROW_INDEX_SQL = f"(slot % shiftleft(1L, {_ROW_INDEX_BITS}))"
# Metrics observed while staging documents: counts, and the sizes used to allocate delivery id ranges.
_COUNT_METRICS = {
    "loadable": "count_if(reason IS NULL)",
    "unloadable": "count(reason)",
    "unreadable_archives": f"count_if(reason = '{UNREADABLE_ARCHIVE}')",
    "faulty": "count_if(reason IS NOT NULL OR size(dropped_innings) > 0)",
    "rostered": "sum(if(reason IS NULL, size(flatten(map_values(info.players))), 0))",
}
_SIZE_METRICS = {
    "tasks": f"max({_TASK_ID_SQL}) + 1",
    "files_per_task": f"max({_ROW_INDEX_SQL}) + 1",
    "ids_per_file": "max(deliveries)",
}


@dataclass(frozen=True)
class LoadReport:
    """File counts by load outcome, plus the number of unreadable archives."""

    loaded: int = 0
    rejected: int = 0
    already_loaded: int = 0
    unreadable_archives: int = 0

    @property
    def seen(self) -> int:
        return self.loaded + self.rejected + self.already_loaded

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(*map(sum, zip(astuple(self), astuple(other))))

    def __str__(self) -> str:
        return (
            f"loaded {self.loaded} of {self.seen} files ({self.rejected} rejected, "
            f"{self.already_loaded} loaded before, {self.unreadable_archives} unreadable archives)"
        )


def load_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    *,
    limit: int | None = None,
    with_officials: bool = False,
) -> LoadReport:
    """Load the top-level .json files of `folder` into the warehouse at `location`."""
    with listed(spark, folder) as listing:
        selected = listing if limit is None else take_first_files(listing, limit)
        return load_listed(
            selected, folder, Warehouse(spark, location), with_officials=with_officials
        )


def load_listed(
    listing: DataFrame,
    folder: str,
    warehouse: Warehouse,
    *,
    with_officials: bool = False,
) -> LoadReport:
    """Load the files in a folder listing. Files whose name is already loaded are skipped without being read."""
    based_on = warehouse.prepare()
    file_count, pending_count = listing.count(), 0
    if not file_count:
        return LoadReport()

    def parse_pages() -> Iterator[DataFrame]:
        nonlocal pending_count
        loaded_files = warehouse.rows_for(MATCH_SOURCES, listing, file_count)
        for page in filter(
            len,
            paginate_listing(
                listing.join(loaded_files, "file_name", "left_anti"), file_count
            ),
        ):
            pending_count += len(page)
            yield parse_documents(read_page(warehouse.spark, page, folder))

    report = store_documents(
        parse_pages(), warehouse, based_on, with_officials=with_officials
    )
    return _finalize_report(report, file_count - pending_count, warehouse)


def load_chunks(
    listing: DataFrame,
    chunk_sizes: dict[str, int],
    folder: str,
    warehouse: Warehouse,
    *,
    with_officials: bool = False,
) -> Iterator[LoadReport]:
    """Load a listing of uniquely named files in chunks, yielding each chunk's report once it is committed.

    `chunk_sizes` maps chunk names to file counts, and the `CHUNK` column holds each file's chunk index in that mapping.
    Each chunk is a separate load, but all are validated and written together by the same few Spark jobs.
    """
    based_on = warehouse.prepare()
    file_count = sum(chunk_sizes.values())
    pending = listing.join(
        warehouse.rows_for(MATCH_SOURCES, listing, file_count), "file_name", "left_anti"
    )
    chunk_lookup = broadcast(listing.select("file_name", CHUNK))
    pages = (
        read_page(warehouse.spark, page, folder)
        for page in filter(len, paginate_listing(pending, file_count))
    )
    with document_batches(warehouse.spark), temporary_location(
        warehouse.spark, "load"
    ) as scratch_dir:
        batches = (
            parse_documents(files.join(chunk_lookup, "file_name")) for files in pages
        )
        parsed, metrics = _stage_documents(batches, f"{scratch_dir}/documents")
        new_rows, _, max_id = _build_new_rows(
            parsed, metrics, warehouse, scratch_dir, with_officials, keep=[CHUNK]
        )
        status_rows = (
            parsed.groupBy(CHUNK, isnull("reason")).count().collect()
            if new_rows
            else []
        )
        counts = Counter(
            {
                (chunk_index, is_loaded): count
                for chunk_index, is_loaded, count in status_rows
            }
        )
        committed = warehouse.append_chunks(
            with_created_at(new_rows),
            list(chunk_sizes),
            based_on,
            highest_innings_id=max_id,
        )
        for chunk_index, size in zip(committed, chunk_sizes.values(), strict=True):
            report = LoadReport(counts[chunk_index, True], counts[chunk_index, False])
            yield _finalize_report(report, size - report.seen, warehouse)


def load_zip_file(
    spark: SparkSession, path: str, location: str, *, with_officials: bool = False
) -> LoadReport:
    """Load one ZIP file, distributed across tasks. If it is missing or unreadable, raise without loading anything."""
    archive = list_zip_files(spark, escape_glob(str(path)), pattern="*")
    with temporary_location(spark, "members") as scratch_dir:
        members = list_members(archive, scratch_dir)
        if archive.isEmpty() or not members.where("entry_number = 0").isEmpty():
            raise ValueError(f"{path} is not a readable ZIP file")
        return _load_members(
            archive, members, Warehouse(spark, location), with_officials
        )


def load_zip_files(
    spark: SparkSession,
    path: str,
    location: str,
    *,
    limit: int | None = None,
    with_officials: bool = False,
) -> LoadReport:
    """Load the ZIP archives at a path, folder or glob into the warehouse at `location`, recording unreadable ones."""
    archives = list_zip_files(spark, path)
    return load_archives(
        archives, Warehouse(spark, location), limit=limit, with_officials=with_officials
    )


def load_archives(
    archives: DataFrame,
    target: Warehouse | PlainTables,
    *,
    limit: int | None = None,
    with_officials: bool = False,
) -> LoadReport:
    """Load a table of downloaded archives. If several contain the same document, use the latest archive's version."""
    with temporary_location(target.spark, "members") as scratch_dir:
        return _load_members(
            archives, list_members(archives, scratch_dir), target, with_officials, limit
        )


def append_archives(
    archives: DataFrame, location: str, *, with_officials: bool = False
) -> LoadReport:
    """Append new matches from archives, in place, to the plain tables that another tool wrote at `location`.

    Match ids are derived from file names, so `matches` alone identifies the files already appended.
    """
    return load_archives(
        archives,
        PlainTables(archives.sparkSession, location),
        with_officials=with_officials,
    )


def load_files(
    landings: DataFrame,
    warehouse: Warehouse,
    *,
    limit: int | None = None,
    with_officials: bool = False,
) -> LoadReport:
    """Load the latest version of each document from (file_id, file_name, landed_at, body) rows.

    For a trial run, `limit` restricts the load to the first files by name, selected before validation.
    The `officials` table is populated only if `with_officials` is set.
    """

    def flag_loaded(metadata: DataFrame) -> DataFrame:
        latest = first_per_group(
            metadata, ["file_name"], [*latest_first_order(), *ROW_POSITION_COLUMNS]
        )
        loaded_files = warehouse.read(MATCH_SOURCES).selectExpr(
            "file_name", "true AS is_known"
        )
        return latest.join(loaded_files, "file_name", "left")

    selected = landings if limit is None else take_first_files(landings, limit)
    return load_landings(
        selected, flag_loaded, warehouse, with_officials=with_officials
    )


def load_landings(
    landings: DataFrame,
    flag_loaded: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    **options: bool,
) -> LoadReport:
    """Load the landed documents returned by `flag_loaded`, skipping those for which it sets `is_known` to true.

    The callback receives the landings without their bodies, and its result is applied as a scan filter.
    Bodies are therefore parsed without a shuffle, and skipped bodies never enter a join.
    """
    based_on = warehouse.prepare()
    documents = landings.where(is_document())
    with as_scan(documents) as scan, staged(
        flag_loaded(with_row_location(scan).drop("body")), "landings"
    ) as flagged:
        files = with_digest(
            filter_by_location(scan, flagged.where("is_known IS NOT TRUE"))
        )
        report = store_documents(
            [parse_documents(files)], warehouse, based_on, **options
        )
        return _finalize_report(report, flagged.where("is_known").count(), warehouse)


def store_documents(
    batches: Iterable[DataFrame],
    warehouse: Warehouse | PlainTables,
    based_on: int | None,
    *,
    with_officials: bool,
    revise: bool = False,
) -> LoadReport:
    """Write batches of parsed documents as a single load. `based_on` is the base version returned by `prepare`.

    With `revise`, the documents are landings whose file names may be duplicated or already loaded. The latest
    loadable version of each file is then upserted, replacing any existing match from that file.
    """
    with document_batches(warehouse.spark), temporary_location(
        warehouse.spark, "load"
    ) as scratch_dir:
        parsed, metrics = _stage_documents(batches, f"{scratch_dir}/documents")
        new_rows, match_count, max_id = _build_new_rows(
            parsed, metrics, warehouse, scratch_dir, with_officials, revise=revise
        )
        if new_rows:
            warehouse.append(
                with_created_at(new_rows), based_on=based_on, highest_innings_id=max_id
            )
    unreadable_count = metrics["unreadable_archives"]
    return LoadReport(
        match_count,
        metrics["unloadable"] - unreadable_count,
        unreadable_archives=unreadable_count,
    )


def with_created_at(rows_by_table: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Set `created_at` to the same current UTC timestamp in every table's rows."""
    now = lit(datetime.now(timezone.utc))
    return {
        table: df.withColumn("created_at", now) for table, df in rows_by_table.items()
    }


def find_new_players(
    documents: DataFrame, players: DataFrame, order_by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return rostered players whose id is not in `players`, taking each name from the first document by `order_by`."""
    candidates = first_per_group(
        flatten.roster_rows(documents, *order_by), ["player_id"], order_by
    )
    return candidates.join(players, "player_id", "left_anti")


def _finalize_report(
    report: LoadReport, already_loaded: int, target: Warehouse | PlainTables
) -> LoadReport:
    report += LoadReport(already_loaded=already_loaded)
    log.info("%s: %s", target.folder.uri, report)
    return report


def _load_members(
    archives: DataFrame,
    members: DataFrame,
    target: Warehouse | PlainTables,
    with_officials: bool,
    limit: int | None = None,
) -> LoadReport:
    """Extract and load the latest archive members whose match is not yet loaded. The anti-join uses metadata only."""
    based_on = target.prepare()
    existing = target.read(
        MATCHES if isinstance(target, PlainTables) else MATCH_SOURCES
    )
    latest = get_latest_members(members)
    candidates = (
        latest if limit is None else take_first_files(latest, limit)
    ).withColumn("match_id", flatten.match_id())
    already_loaded = candidates.join(existing, "match_id", "left_semi").count()
    unreadable = members.where("entry_number = 0").selectExpr(
        "concat(archive_id, '/', archive_name) AS file_name",
        "archive_id AS file_id",
        "fetched_at AS landed_at",
        f"'{UNREADABLE_ARCHIVE}' AS reason",
        "array() AS dropped_innings",
        "array(array()) AS breaches",
    )
    documents = parse_documents(
        read_members(archives, candidates.join(existing, "match_id", "left_anti"))
    )
    documents = documents.unionByName(unreadable, allowMissingColumns=True)
    report = store_documents(
        [documents], target, based_on, with_officials=with_officials
    )
    return _finalize_report(report, already_loaded, target)


def _stage_documents(
    batches: Iterable[DataFrame], path: str
) -> tuple[DataFrame | None, Counter]:
    """Stage the documents and their ids as Parquet, collecting metrics during the write.

    Materializing the nondeterministic `slot` values keeps them stable across task retries.
    """
    documents, metrics = None, Counter()
    for batch in batches:
        slot = monotonically_increasing_id() + (metrics["tasks"] << _ROW_INDEX_BITS)
        id_columns = {
            "match_id": flatten.match_id(),
            "deliveries": flatten.delivery_count(),
            "slot": slot,
        }
        documents = batch.withColumns(id_columns)
        observation = Observation()
        metric_exprs = (
            expr(f"{sql} AS {name}")
            for name, sql in (_COUNT_METRICS | _SIZE_METRICS).items()
        )
        documents.observe(observation, *metric_exprs).write.parquet(path, "append")
        for name, value in observation.get.items():
            metrics[name] = (sum if name in _COUNT_METRICS else max)(
                [metrics[name], value or 0]
            )
    if documents is None:
        return None, metrics
    return (
        documents.sparkSession.read.schema(documents.schema).parquet(escape_glob(path)),
        metrics,
    )


def _build_new_rows(
    parsed: DataFrame | None,
    metrics: Counter,
    warehouse: Warehouse | PlainTables,
    scratch_dir: str,
    with_officials: bool,
    revise: bool = False,
    keep: Sequence[str] = (),
) -> tuple[dict[Table, DataFrame], int, int]:
    """Return the staged documents' new rows per table, their match count, and the new delivery id high-water mark.

    The `keep` columns pass through from each document to its rows. A new player is attributed to the first
    document ordered by those columns.
    """
    match_count = metrics["loadable"]
    max_id = warehouse.highest_innings_id()
    new_rows = {}
    if metrics["faulty"]:
        invalid = parsed.where("reason IS NOT NULL OR size(dropped_innings) > 0")
        new_rows[REJECTS] = find_new_rejects(
            invalid, warehouse.rows_for(REJECTS, invalid, metrics["faulty"]), *keep
        )
        if metrics["unloadable"]:
            previously_rejected = warehouse.rows_for(
                REJECTED_FILES, invalid, metrics["faulty"]
            )
            latest = (
                first_per_group(parsed, ["file_name"], latest_first_order())
                if revise
                else parsed
            )
            new_rows[REJECTED_FILES] = find_newly_rejected_files(
                latest, previously_rejected
            )
    if match_count:
        accepted = loadable(parsed)
        existing_players = warehouse.rows_for(
            PLAYERS, flatten.roster_rows(accepted), metrics["rostered"]
        )
        new_rows[PLAYERS] = find_new_players(
            accepted,
            existing_players,
            LANDING_ORDER if revise else [*keep, "file_name"],
        )
        if revise:
            accepted = first_per_group_in_place(
                accepted, ["file_name"], latest_first_order(), spread=False
            )
            existing_ids = accepted.select("match_id").join(
                warehouse.read(MATCH_SOURCES), "match_id", "left_semi"
            )
            match_count = accepted.count()
            replaced = materialize_to_parquet(
                existing_ids.hint("rebalance"), f"{scratch_dir}/replaced"
            )
            if not replaced.isEmpty():
                new_rows[REPLACED_MATCHES] = replaced
        # Allocate a disjoint range of delivery ids to each file to avoid a sort or shuffle.
        file_index_sql = (
            f"{_TASK_ID_SQL} * {metrics['files_per_task']} + {_ROW_INDEX_SQL}"
        )
        id_offset = expr(f"{max_id} + ({file_index_sql}) * {metrics['ids_per_file']}")
        new_rows |= _build_match_tables(
            accepted.withColumn("ids_before", id_offset), *keep
        )
        if with_officials:
            existing_officials = warehouse.rows_for(OFFICIALS, accepted, match_count)
            new_rows[OFFICIALS] = _find_new_officials(
                accepted, existing_officials, new_rows.get(REPLACED_MATCHES), *keep
            )
        max_id += metrics["tasks"] * metrics["files_per_task"] * metrics["ids_per_file"]
    return new_rows, match_count, max_id


def _build_match_tables(accepted: DataFrame, *keep: str) -> dict[Table, DataFrame]:
    """Flatten accepted documents into rows for each match table. Rosters are rebalanced to avoid small files."""
    deliveries = flatten.delivery_rows(accepted, "match_id", "ids_before", *keep)
    return {
        INNINGS: deliveries.withColumn(
            "innings_id", expr("ids_before + delivery_number")
        ),
        MATCHES: flatten.flatten_match_info(accepted, "match_id", *keep),
        MATCH_PLAYERS: flatten.roster_rows(accepted, "match_id", *keep).hint(
            "rebalance"
        ),
        MATCH_SOURCES: accepted,
    }


def _find_new_officials(
    accepted: DataFrame, officials: DataFrame, replaced: DataFrame | None, *keep: str
) -> DataFrame:
    """Return the officials to insert, skipping any already extracted. A revised match has all its officials replaced."""
    if replaced is not None:
        officials = officials.join(replaced, "match_id", "left_anti")
    return flatten.flatten_officials(accepted, "match_id", *keep).join(
        officials, list(OFFICIALS.key), "left_anti"
    )
