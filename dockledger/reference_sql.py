"""Reference SQL (DuckDB dialect) stating what a job returns, one ``.sql`` file per job.

The files sit beside the operator modules whose jobs they describe and are
used by the tests to check the Spark plans against a plain formulation.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["dockledger.operators", "dockledger.sources", "dockledger.plans", "dockledger.functions", "dockledger.streaming"]


def reference_sql() -> dict[str, str]:
    """Job name to SQL text for every job that has a reference query."""
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
