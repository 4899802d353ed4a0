"""Load a query's reference DuckDB SQL, used to cross-check its results with a second engine."""

from __future__ import annotations

import sys
from collections.abc import Callable
from importlib import resources


def read_query_sql(query: Callable) -> str | None:
    """Read `sql/<query name>.sql` from the query's package, or return None if it has no SQL equivalent."""
    package = sys.modules[query.__module__].__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
