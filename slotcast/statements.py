"""Reference SQL for each job's result, written in DuckDB's dialect over views named after the extracts.

The statements live in the ``sql`` directories next to the jobs. They are not designed to scale and
share no code with the jobs, so they serve as documentation and as an independent check.
"""

import re
from importlib import resources

_PACKAGES = ("slotcast.plans", "slotcast.streaming")
_INCLUDE_PATTERN = re.compile(r"\{([a-z][a-z0-9_]*)\}")


def statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its includes."""
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_includes(sql_file.read_text(encoding="utf-8"))
    raise ValueError(f"there is no SQL statement named {name!r}")


def expand_includes(sql: str) -> str:
    """Replace each ``{name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
