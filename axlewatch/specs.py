"""Reference SQL queries that document and verify each job's expected output.

A job's query is stored in ``sql/<job name>.sql`` next to its module. Queries target DuckDB in the UTC time
zone, read from one view per recording dataset, and favour clarity over speed. They may select from the
shared relations in ``fleet/sql``, and may use a ``{name}`` placeholder to inline another query file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "fleet" / "sql"


def spec_path(job: Callable) -> Path:
    """Return the path to the reference query for ``job``. Approximate and ML jobs have no such file."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def spec_sql(job: Callable) -> str:
    """Return the reference query for ``job`` with its dependencies resolved."""
    return resolve_sql_dependencies(spec_path(job).read_text())


def resolve_sql_dependencies(query: str) -> str:
    """Expand ``{name}`` placeholders in ``query`` and prepend the shared relations it depends on as CTEs."""
    while placeholder := re.search(r"\{([a-z_]+)\}", query):
        subquery = next(_PACKAGE_DIR.glob(f"*/sql/{placeholder[1]}.sql")).read_text()
        query = query.replace(placeholder[0], f"(\n{subquery})")
    shared_queries = {
        path.stem: path.read_text() for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_queries and name not in ctes:
                collect_ctes(shared_queries[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{shared_queries[name]})"

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query}\n)"
        if ctes
        else query
    )
