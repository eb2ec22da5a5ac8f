"""Job discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from changefold.jobs import (
    analysis,
    checks,
    estimates,
    feed,
    ingest,
    publish,
    state,
    streams,
)

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by function name."""
    return {
        name: member
        for module in (
            ingest,
            state,
            publish,
            checks,
            feed,
            analysis,
            streams,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's expected output from the input tables, if one exists.

    The query is read from ``sql/<job>.sql`` and may use the definitions in ``sql/common_tables.sql``.
    """
    sql_dir = files(__package__) / "sql"
    sql_file = sql_dir / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    return f"{(sql_dir / 'common_tables.sql').read_text()}\nselect * from (\n{sql_file.read_text()})"
