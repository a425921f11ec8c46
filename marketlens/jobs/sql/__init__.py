"""Reference SQL: independent DuckDB statements of what each job returns.

Each ``<module>/<query>.sql`` file states the result of the job of that name in
``marketlens.jobs.<module>``, over views named after the raw tables. Tests run
both and compare the rows. ``{{name}}`` pulls in a shared block of common table
expressions from ``_shared/<name>.sql`` (for example the clean daily panel).
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(*parts: str) -> str:
    return resources.files(__package__).joinpath(*parts).read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """Query name -> job module name, for every query that has reference SQL."""
    root = resources.files(__package__)
    found = {}
    for folder in root.iterdir():
        if folder.is_dir() and not folder.name.startswith("_"):
            for item in folder.iterdir():
                if item.name.endswith(".sql"):
                    found[item.name[: -len(".sql")]] = folder.name
    return dict(sorted(found.items()))


def reference_sql(name: str) -> str:
    """The full DuckDB text of one query, shared blocks expanded."""
    module = reference_queries()[name]
    text = _read(module, f"{name}.sql")
    return _INCLUDE.sub(lambda m: _read("_shared", f"{m.group(1)}.sql").strip(), text).strip()
