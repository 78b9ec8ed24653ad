"""Reference SQL (DuckDB dialect) that states what some queries return.

The ``.sql`` files beside the plans are self-describing answers over the input tables
registered as views under their own names. They exist to test the Spark jobs: each one
is computed a second, independent way and compared row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_CTES = {"/*SCORECARDS*/": "scorecards_cte", "/*PARSED*/": "parsed_cte", "/*EVENTS*/": "library_events_cte",
         "/*NORMAL*/": "normal_texts_cte"}


def load_sql(name: str) -> str:
    """The reference SQL for ``name``, with the shared scorecard expression inlined."""
    sql = (_HERE / f"{name}.sql").read_text()
    for token, cte_name in _CTES.items():
        if token in sql:
            cte = (_HERE / f"{cte_name}.sql").read_text()
            cte = "\n".join(line for line in cte.splitlines() if not line.startswith("--"))
            sql = sql.replace(token, cte)
    return sql


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_cte"))
