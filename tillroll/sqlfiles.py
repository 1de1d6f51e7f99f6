"""Load the DuckDB reference SQL that defines each query's result independently of Spark."""

import re
from collections.abc import Sequence
from pathlib import Path

DEFAULT_SQL_ROOT = Path(__file__).parent

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)/(\w+)\}")


def load_sql(
    package: str, name: str, roots: Sequence[Path] = (DEFAULT_SQL_ROOT,)
) -> str:
    """Read `<package>/sql/<name>.sql` from the first directory in `roots` that contains it.

    Each `${package/name}` placeholder is expanded recursively to the statement it references.
    """
    for root in roots:
        path = root / package / "sql" / f"{name}.sql"
        if path.exists():
            statement = path.read_text(encoding="utf-8")
            return _INCLUDE_PATTERN.sub(
                lambda match: load_sql(*match.groups(), roots), statement
            )
    raise FileNotFoundError(f"no statement {package}/{name}")
