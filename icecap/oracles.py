"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` beside the operator modules is one SELECT over the landed
tables registered as views under their own names. Two placeholders keep the
files short: ``{{name:COLUMN}}`` expands to the display-spelling expression of
a raw feed-name column (DuckDB has no ICU title case), and ``{{sql:QUERY}}``
inlines another query's SQL. Tests compare each Spark query with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def display_name_sql(col: str) -> str:
    """DuckDB expression equal to ``functions.names.normalize_name`` on feed names."""
    s = f"regexp_replace({col}, '\\.([^.]*)$', ' \\1')"

    def ch(i: str) -> str:
        return f"substring({s}, {i}, 1)"

    def alnum(i: str) -> str:
        return f"regexp_matches({ch(i)}, '^[\\p{{L}}\\p{{N}}]$')"

    start = (f"(regexp_matches({ch('i')}, '^\\p{{L}}$') AND (i = 1 OR NOT ({alnum('i - 1')} OR "
             f"({ch('i - 1')} IN ('''', '.') AND i > 2 AND {alnum('i - 2')}))))")
    lone = (f"({ch('i - 1')} = '.' AND {ch('i + 1')} = '.' "
            f"AND regexp_matches(lower({ch('i')}), '^[a-z]$'))")
    return (f"(CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({s}) + 1), lambda i: CASE WHEN {start} OR {lone} "
            f"THEN upper({ch('i')}) ELSE lower({ch('i')}) END), '') END)")


def render(sql: str) -> str:
    sql = re.sub(r"\{\{sql:(\w+)\}\}", lambda m: render(load(m.group(1))), sql)
    return re.sub(r"\{\{name:(\w+)\}\}", lambda m: display_name_sql(m.group(1)), sql)


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_all() -> dict[str, str]:
    """Rendered SQL of every query that has one."""
    return {n: render(load(n)) for n in names()}
