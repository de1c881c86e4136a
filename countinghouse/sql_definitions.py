"""Reference implementations of the jobs in DuckDB SQL, used by tests to validate the Spark results.

Each `sql/<name>.sql` next to a job is one SELECT over the landed raw tables. It may reference other such files by
name. The macro `@name(argument)` expands to `functions/sql/<name>.sql`, with `$text` replaced by the argument.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_EXPRESSIONS = _PACKAGE / "functions" / "sql"


class SqlDefinitions:
    """A registry of the SQL queries in this package and any `extra_folders`, keyed by name."""

    def __init__(self, *extra_folders: Path):
        files = [
            file
            for folder in (_PACKAGE, *extra_folders)
            for file in folder.rglob("*.sql")
        ]
        self._selects = {
            file.stem: file.read_text("utf-8")
            for file in files
            if file.parent != _EXPRESSIONS
        }

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def select(self, name: str) -> str:
        """Return the raw SQL of the named query."""
        return self._selects[name]

    def statement(self, name: str) -> str:
        """Build a self-contained statement for the named query, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{table} AS (\n{self._selects[table]})"
            for table in self._with_inputs(name)
        )
        return _expand(f"WITH {ctes}\nSELECT * FROM {name}")

    def _with_inputs(self, name: str) -> list[str]:
        deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", self._selects[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [*(table for dep in deps for table in self._with_inputs(dep)), name]
            )
        )


def _expand(sql: str) -> str:
    def expand_macro(match: re.Match) -> str:
        template = (_EXPRESSIONS / f"{match[1]}.sql").read_text("utf-8").strip()
        return _expand(f"({template.replace('$text', match[2])})")

    return re.sub(r"@(\w+)\(([\w.]+)\)", expand_macro, sql)
