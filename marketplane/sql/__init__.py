"""DuckDB statements that state what some pipelines return, used to test them over the same tables.

A statement may use another one as a subquery by writing ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module, with ``{{other}}`` includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
