"""DuckDB reference queries for the dataset jobs that can be expressed in SQL.

Each query is named after its job and stored in the `sql` folder of the job's package. Queries are kept as
simple as possible, so each serves as both a readable specification and an independent test of its job.
"""

import re
from importlib import resources

from cinetally.registry import DatasetJob


def get_job_sql(job: DatasetJob) -> str | None:
    """Return the job's reference query, ready to run against the dataset's tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query references: `history`, `message_events` or `line_events`.

    Each CTE exposes the decoded events of one source table, with the event time parsed as `event_ts`.
    """
    sources = {"history": "FROM viewing_events"}
    for name in ("message_events", "line_events"):
        sources[name] = _read_template("decode_events").replace(
            "$texts", f"({_read_template(name)})"
        )
    ctes = [
        f"{name} AS ({_read_template('parse_times').replace('$events', f'({events_sql})')})"
        for name, events_sql in sources.items()
        if re.search(rf"\b(FROM|JOIN) {name}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _read_template(name: str) -> str:
    return (resources.files("cinetally.functions") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
