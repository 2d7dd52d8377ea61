"""Reference implementations of the exact queries in plain DuckDB SQL, not optimised for scale.

The statements live in a `sql` folder next to the code they describe, and the tests compare the two. They read
the input tables by name. A `$name` placeholder is replaced with the contents of `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the query `name` has reference SQL. Estimates, samples and models have no exact result, so don't."""
    return name in _find_sql_files()


def plain_sql(name: str) -> str:
    """Return the reference SQL for the query `name`, with shared fragments substituted."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            fragment: f"\n{plain_sql(fragment)}"
            for fragment in template.get_identifiers()
        }
    )
