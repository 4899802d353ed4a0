"""Load ball-by-ball cricket documents into a Parquet warehouse, and query it."""

from __future__ import annotations

import argparse
import logging
import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorebook.catalog import discover_queries
from scorebook.documents.parsing import list_schema_violations, parse_documents
from scorebook.documents.validation import verdicts
from scorebook.plans.contents import table_sizes
from scorebook.plans.end_to_end import build_standard_reports
from scorebook.plans.export import export_documents, left_out_matches
from scorebook.plans.faults import current_faults, fault_history
from scorebook.plans.load import (
    TRIAL_FILE_COUNT,
    append_archives,
    load_folder,
    load_zip_files,
)
from scorebook.plans.quarantine import enforce_constraints
from scorebook.session import build_session
from scorebook.sources.archives import list_zip_files
from scorebook.sources.export import open_tables
from scorebook.sources.folder import read_folder
from scorebook.streaming.chunks import CHUNK_SIZE, load_in_chunks
from scorebook.warehouse.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    options.run(spark or build_session(), options)


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create any missing warehouse tables, and print each table's row count and location."""
    warehouse = _configure_warehouse(spark, options)
    warehouse.create_tables()
    for table in table_sizes(warehouse).collect():
        print(
            f"{table.table_name:16}{table.row_count:>16,} rows  {warehouse.locations()[table.table_name]}"
        )


def _configure_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    overrides = {
        name: count
        for name in ("match_buckets", "key_buckets")
        if (count := getattr(options, name)) is not None
    }
    return Warehouse(
        spark,
        options.warehouse,
        replace(Warehouse(spark, options.warehouse).layout, **overrides),
    )


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of JSON documents."""
    if options.chunks:
        warehouse = Warehouse(spark, options.warehouse)
        report = load_in_chunks(
            options.source, warehouse, options.chunks, with_officials=options.officials
        )
    else:
        report = load_folder(
            spark, options.source, options.warehouse, **_load_options(options)
        )
    print(report)


def _load_zip(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a ZIP archive of JSON documents, or a folder of such archives."""
    print(
        load_zip_files(
            spark, options.source, options.warehouse, **_load_options(options)
        )
    )


def _append_zip(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append matches from ZIP archives, in place, to plain Parquet tables written by another tool."""
    print(append_archives(list_zip_files(spark, options.source), options.tables))


def _load_options(options: argparse.Namespace) -> dict:
    return {"limit": options.trial, "with_officials": options.officials}


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the tables, load ZIP archives and show the three standard reports."""
    _load_zip(spark, options)
    for name, report_df in build_standard_reports(
        Warehouse(spark, options.warehouse)
    ).items():
        print(name)
        report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Populate a new warehouse from exported tables, or with a compacted copy of another warehouse."""
    _configure_warehouse(spark, options).import_tables(
        open_tables(spark, options.source)
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Populate a new warehouse with the rows that satisfy all constraints, and quarantine the rest alongside them."""
    enforce_constraints(
        open_tables(spark, options.source), Warehouse(spark, options.warehouse)
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a document or a folder of documents without loading them."""

    def validate_files(files_df: DataFrame) -> DataFrame:
        files_df = files_df.select("file_name", "body")
        return (
            list_schema_violations(files_df)
            if options.breaches
            else verdicts(parse_documents(files_df))
        )

    folder, file_name = (
        posixpath.split(options.source)
        if options.source.endswith(".json")
        else (options.source, None)
    )
    _write_or_show(
        read_folder(spark, folder or ".", validate_files, only=file_name), options
    )


def _show_rejections(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the errors for each currently rejected file."""
    _write_or_show(
        (fault_history if options.history else current_faults)(
            Warehouse(spark, options.warehouse)
        ),
        options,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored matches to a folder as JSON documents, and show those with missing deliveries."""
    print(export_documents(open_tables(spark, options.source), options.folder))
    left_out_matches(spark, options.folder).show(MAX_DISPLAY_ROWS, truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against matches, innings, players, match_players and officials."""
    _write_or_show(open_tables(spark, options.source).sql(options.text), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(discover_queries()[options.name](spark, options.source), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for create_parser in (
        add_command("init", _init, "warehouse"),
        add_command("copy", _copy, "source", "warehouse"),
    ):
        create_parser.add_argument(
            "--match-buckets",
            type=int,
            help="the buckets of matches and innings, or 0 for none",
        )
        create_parser.add_argument(
            "--key-buckets",
            type=int,
            help="the partitions of the tables that loads look keys up in",
        )
    for name, handler in (
        ("load-folder", _load_folder),
        ("load-zip", _load_zip),
        ("run-all", _run_all),
    ):
        load_parser = add_command(name, handler, "source", "warehouse")
        load_parser.add_argument(
            "--officials", action="store_true", help="also fill the officials table"
        )
        mode_group = load_parser.add_mutually_exclusive_group()
        count_kwargs = {"type": int, "nargs": "?", "metavar": "FILES"}
        mode_group.add_argument(
            "--trial",
            const=TRIAL_FILE_COUNT,
            help="load only the first files (%(const)s)",
            **count_kwargs,
        )
        if handler is _load_folder:
            mode_group.add_argument(
                "--chunks",
                const=CHUNK_SIZE,
                help="load so many at a time (%(const)s)",
                **count_kwargs,
            )
    add_command("append-zip", _append_zip, "source", "tables")
    add_command("clean", _clean, "source", "warehouse")
    add_command("export", _export, "source", "folder")

    validate_parser = add_command("validate", _validate, "source")
    validate_parser.add_argument(
        "--breaches", action="store_true", help="list every breach instead of verdicts"
    )
    query_parser = add_command("query", _query, "source")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    faults_parser = add_command("faults", _show_rejections, "warehouse")
    faults_parser.add_argument(
        "--history",
        action="store_true",
        help="also list the faults that are past, with their status",
    )
    for read_parser in (
        validate_parser,
        query_parser,
        faults_parser,
        add_command("sql", _sql, "source", "text"),
    ):
        read_parser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
