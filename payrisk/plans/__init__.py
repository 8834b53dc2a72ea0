"""Jobs: one function per query, each taking ``(spark, data_dir)``.

Queries whose results plain SQL can state also have a ``<query>.sql`` file in
this folder: DuckDB SQL over views named after the tables (``payments``,
``payment_scores``, ...), used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name -> result SQL text, for every ``.sql`` file beside the jobs."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
