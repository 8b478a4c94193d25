"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file reads the tables as views named after them
(``consent_events``, ``file_arrivals``, ...) and returns the rows of the job
of the same name in :mod:`consentlens.jobs`.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the available SQL files, without extension."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
