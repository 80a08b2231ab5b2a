"""Discover jobs by name and load the reference SQL for those that can be expressed in SQL."""

import inspect
import re
from collections.abc import Callable, Sequence
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from postlytics.plans import (
    accounts,
    activity,
    analysis,
    maintenance,
    network,
    sentiment,
    terms,
    topics,
    tweets,
)
from postlytics.streaming import jobs as streams

_JOB_MODULES = (
    tweets,
    accounts,
    activity,
    terms,
    sentiment,
    topics,
    network,
    maintenance,
    streams,
    analysis,
)
_SQL_FOLDERS = (
    files("postlytics.plans") / "sql",
    files("postlytics.streaming") / "sql",
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name. Each takes a session and an input directory."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference queries over the input tables, keyed by job name.

    The queries favour readability over speed, and the tests validate job output against them. Within a
    ``.sql`` file, ``{{name}}`` expands to the query in ``name.sql``.
    """
    sql_templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)}}",
            lambda match: f"(\n{render_sql(match[1])})",
            sql_templates[name],
        )

    return {name: render_sql(name) for name in discover_jobs() if name in sql_templates}
