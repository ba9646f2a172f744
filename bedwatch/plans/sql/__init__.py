"""DuckDB SQL stating what report and audit queries return.

Each ``<name>.sql`` file is a query over the stored tables and raw feeds
registered as views under their own names; the tests compare the Spark
jobs of the same name with it.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
