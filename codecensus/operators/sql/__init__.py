"""DuckDB statements of what each report returns, used to test the Spark jobs.

Each ``<report>.sql`` file is a self-contained query over views named after
the raw exports (``languages``, ``licenses``, ``files``, ``contents``,
``commits``, ``license_texts``, ``license_files``).  The marker comments ``/*language_lists*/``,
``/*clean_commits*/`` and ``/*fork_families*/`` stand for the shared steps in
the files of these names.
"""

from __future__ import annotations

from importlib import resources

_INCLUDES = ("language_lists", "clean_commits", "fork_families")
_SUFFIXES = "language_suffixes"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports that have a DuckDB statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
