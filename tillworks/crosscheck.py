"""DuckDB reference queries for validating job output against a second engine.

Each package keeps one query per job in its ``sql`` folder. The queries are written for clarity, not for scale, and
may reference one another by name. :func:`build_reference_sql` expands one into a standalone query over the raw feeds.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Macros that the queries invoke as name{argument}. DuckDB divides in floating point, so cents{} casts a
# quotient to decimal to remove floating-point error before rounding it to two places.
_SQL_MACROS = {
    "cents": "CAST(round(CAST({0} AS DECIMAL(38, 10)), 2) AS DECIMAL(24, 2))",
    "money": "try_cast(CAST({0} AS VARCHAR) AS DECIMAL(18, 2))",
    "whole": "try_cast(try_cast({0} AS DECIMAL(18, 0)) AS INTEGER)",
    "time": (
        r"IF(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? Z'), "
        "try_cast(replace({0}, ' Z', '') AS TIMESTAMP), NULL)"
    ),
}


def list_reference_queries() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def build_reference_sql(name: str, **source_overrides: str) -> str:
    """Build a standalone query that computes ``name`` from the raw feeds, which must exist as tables or views.

    ``source_overrides`` maps source names to replacement relations. SQL files can apply the same overrides with
    ``other_query[source=relation]``, for example to stage only the rows of a single load.
    """
    ctes = {}

    def add_cte(query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text()
        for source, relation in source_overrides.items():
            sql = re.sub(rf"\b(FROM|JOIN) {source}\b", rf"\1 {relation}", sql)
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)\b(?!\[)", sql):
            if source in _SQL_FILES and source not in ctes:
                add_cte(source)
        sql = re.sub(
            r"\b([a-z]+)\{([^{}]*)\}",
            lambda call: _SQL_MACROS[call[1]].format(call[2]),
            sql,
        )
        ctes[query_name] = re.sub(
            r"\b(\w+)\[(\w+=\w+(?:, \w+=\w+)*)\]", _expand_subquery, sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_subquery(call: re.Match) -> str:
    return f"({build_reference_sql(call[1], **dict(pair.split('=') for pair in call[2].split(', ')))})"
