"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside the query modules is a DuckDB statement over
the tables registered as views under their own names (``raw_reviews``,
``product_meta``, ``review_feed``, ``user_factors``, ``item_factors``). The
test suite runs each one and compares it with the Spark query of that name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
