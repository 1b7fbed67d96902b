"""Reference SQL for the queries, written for DuckDB with each landed table exposed as a view of the same name.

The specs share no logic with the Spark code, so they validate it independently. SQL cannot open zip archives,
so specs that depend on archives expect an additional view, ``vulncheck_members(file_path, problem, payload)``.

A file may declare dependencies in a header such as ``-- uses: a, b(c)``. This exposes the result of ``a.sql`` as the
CTE ``a``, and the result of ``b.sql``, with ``c`` bound to its input table ``given``, as ``b_of_c``.
"""

import re
from datetime import date
from functools import cache
from importlib.resources import files

from vulnsift.functions.cvss.v4 import top_scores
from vulnsift.queries import RUN_DATE


def _build_cvss4_top_scores_sql() -> str:
    rows = ", ".join(
        f"({''.join(map(str, macrovector))}, {tenths})"
        for macrovector, tenths in top_scores().items()
    )
    return f"SELECT * FROM (VALUES {rows}) AS scores(macrovector, tenths)\n"


@cache
def _load_statements() -> dict[str, str]:
    topic_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    )
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    return statements | {"cvss4_top_scores": _build_cvss4_top_scores_sql()}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in topological order, keyed by CTE name."""
    header = re.match(r"-- uses: (.+)", _load_statements()[name])
    ctes = {}
    for dep_name, input_name in re.findall(
        r"(\w+)(?:\((\w+)\))?", header[1] if header else ""
    ):
        ctes |= _resolve_dependencies(input_name or dep_name) | {
            input_name or dep_name: _load_statements()[input_name or dep_name]
        }
        if input_name:
            ctes[f"{dep_name}_of_{input_name}"] = _build_query_with_ctes(
                dep_name, given=f"FROM {input_name}\n"
            )
    return ctes


def _build_query_with_ctes(name: str, **extra_ctes: str) -> str:
    ctes = ", ".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in (extra_ctes | _resolve_dependencies(name)).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})\n"
        if ctes
        else _load_statements()[name]
    )


def has_spec(name: str) -> bool:
    return name in _load_statements()


def render_spec(name: str, run_date: date = RUN_DATE, legacy: bool = False) -> str:
    """Render the named spec as executable SQL, resolving its dependencies and placeholders."""
    policy = "'legacy'" if legacy else "'count'"
    return (
        _build_query_with_ctes(name)
        .replace("{run_date}", f"DATE '{run_date}'")
        .replace("{policy}", policy)
    )
