"""Plain DuckDB statements of what the named queries return. The tests compare the two.

Each file is named after its query, reads the tables of an export as views, and expects the time
zone UTC. `{{name}}` stands for another query, or for a shared subquery in `parts/`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _render_template(path: Path) -> str:
    def subquery(match: re.Match[str]) -> str:
        (included,) = SQL_DIR.rglob(f"{match[1]}.sql")
        return f"(\n{_render_template(included)})"

    return re.sub(r"\{\{(\w+)\}\}", subquery, path.read_text(encoding="utf-8"))


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """The complete statements in a folder, by name."""
    return {path.stem: _render_template(path) for path in sorted(folder.glob("*.sql"))}
