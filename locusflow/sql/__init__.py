"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each ``<name>.sql`` file reads the input tables as views named after them
(``call_records``, ``stored_snps``, ``dictionary_lines``, ...) and returns the
same columns as the job of that name.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
