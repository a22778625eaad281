"""DuckDB reference implementations of the queries, not optimized for scale.

Each `<query>.sql` reads the data directory's tables through views of the same names. `{{name}}`
expands to the subquery in `parts/<name>.sql`. The tests check each query against its reference SQL.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load every `.sql` file in `sql_dir` with its includes expanded, keyed by file stem."""
    return {path.stem: _expand_includes(path) for path in sorted(sql_dir.glob("*.sql"))}


def _expand_includes(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_includes(SQL_FOLDER / 'parts' / f'{match[1]}.sql')})"

    return re.sub(r"\{\{(\w+)}}", render_subquery, path.read_text(encoding="utf-8"))
