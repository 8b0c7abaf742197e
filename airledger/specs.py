"""Reference SQL for each pipeline's output, run in DuckDB against views named after the input tables.

The statements favor readability over performance and share no code with the pipelines; the tests compare the two.
Each is stored in the `sql` folder next to its pipeline. A first line of `-- uses: a, b` lists the shared CTEs it needs.
"""

from collections.abc import Iterable
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SQL_FOLDERS = (PACKAGE_DIR / "plans" / "sql", PACKAGE_DIR / "streaming" / "sql")
# The reference SQL for models covers the output rows and every column except the prediction.
MODEL_SQL_FOLDER = PACKAGE_DIR / "models" / "sql"
SHARED_SQL_FOLDER = SQL_FOLDERS[0] / "shared"
USES_DIRECTIVE = "-- uses:"


def load_statement(path: Path) -> str:
    """Load a SQL statement and prepend the shared CTEs it uses."""
    text = path.read_text(encoding="utf-8")
    if not text.startswith(USES_DIRECTIVE):
        return text
    header, _, body = text.partition("\n")
    cte_names = [
        name.strip() for name in header.removeprefix(USES_DIRECTIVE).split(",")
    ]
    cte_files = {
        file.stem: file
        for folder in (SHARED_SQL_FOLDER, path.parent / SHARED_SQL_FOLDER.name)
        for file in folder.glob("*.sql")
    }
    ctes = ",\n".join(
        cte_files[name].read_text(encoding="utf-8").strip() for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def load_statements(folders: Iterable[Path] = SQL_FOLDERS) -> dict[str, str]:
    """Load all SQL statements in `folders`, keyed by pipeline name."""
    return {
        path.stem: load_statement(path)
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }
