"""Load the DuckDB SQL that defines a query's expected result."""

import re
from pathlib import Path

_PLANS_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str, base_dir: Path = _PLANS_FOLDER) -> str:
    """Read ``<name>.sql`` from a subpackage, recursively inlining each ``${other}`` reference as a subquery."""
    paths = [*base_dir.glob(f"*/{name}.sql"), *_PLANS_FOLDER.glob(f"*/{name}.sql")]
    if not paths:
        raise FileNotFoundError(f"there is no SQL definition of {name}")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1], base_dir)})",
        paths[0].read_text(encoding="utf-8"),
    )
