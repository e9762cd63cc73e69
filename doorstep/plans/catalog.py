"""Look up queries and their reference SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from importlib.resources import files

from doorstep.plans import (
    checkouts,
    experiment,
    orders,
    policy,
    reports,
    risk,
    scores,
    streams,
)
from doorstep.plans.inputs import Query

QUERY_MODULES = (orders, reports, risk, scores, policy, checkouts, experiment, streams)

_SQL_DIR = files("doorstep.plans") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a query's reference DuckDB SQL, which defines its result over the source tables and is not tuned for scale.

    A ``{name}`` placeholder references another definition or a shared step and is expanded recursively as a subquery.
    """
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
