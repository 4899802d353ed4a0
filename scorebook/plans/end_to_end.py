"""End-to-end pipeline that loads archives and builds the three standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.plans.load import load_archives
from scorebook.reports import batting, teams
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.warehouse import Warehouse


def build_standard_reports(tables: CoreTables) -> dict[str, DataFrame]:
    """Return team win records, the best team per gender and the top strike rates, keyed by report name."""
    matches = tables.matches
    return {
        "team_win_records": teams.win_records(matches),
        "best_team_per_gender": teams.best_teams(matches),
        "top_strike_rates": batting.top_strike_rates(tables.deliveries, matches),
    }


def load_and_report(archives: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create the tables, load the archives, and run the standard reports on the loaded data."""
    load_archives(archives, warehouse)
    return build_standard_reports(warehouse)
