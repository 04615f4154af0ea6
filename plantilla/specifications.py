"""Reference queries in DuckDB SQL that define each job's expected output.

The files in the ``sql`` directories favor readability over scalability; tests compare each job against its query. A
file can reference another as a table by declaring it on a ``-- uses:`` line, and can call the macros in ``MACROS``.
"""

import re
from functools import cache
from pathlib import Path

# Each macro takes one column, which is substituted for the $ placeholder.
MACROS = {
    "FILLED": "coalesce(trim($, ' ') <> '', false)",
    "AS_INTEGER": (
        r"CASE WHEN regexp_full_match($, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*') "
        r"THEN TRY_CAST(regexp_extract($, '-') || '0' || regexp_extract(split_part($, '.', 1), '\d+') AS INTEGER) END"
    ),
    "AS_DAY": r"CASE WHEN regexp_full_match($, '\d{4}-\d\d-\d\d') AND $ >= '0001' THEN TRY_CAST($ AS DATE) END",
    "ASCII_LOWER": "translate($, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "SALARY_BAND": "CASE WHEN $ < 30000 THEN 'Bajo' WHEN $ <= 45000 THEN 'Medio' ELSE 'Alto' END",
    "RATED": "coalesce($ IN ('Bajo', 'Medio', 'Alto', 'Muy Alto'), false)",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(MACROS)})\(([\w.]+)\)")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_specification(name: str) -> str:
    """Load ``<name>.sql`` and expand it into a self-contained query over the raw tables."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def list_specification_names() -> set[str]:
    return set(_files())


def expand_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions and expand all macros."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return _MACRO_CALL_PATTERN.sub(
        lambda match: "(" + MACROS[match[1]].replace("$", match[2]) + ")", statement
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.replace(",", " ").split():
            query = _files()[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}
