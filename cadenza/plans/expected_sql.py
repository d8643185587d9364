"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job modules is a plain SQL statement over
the staged tables registered as views under their own names.  Jobs whose
result SQL cannot state exactly (token signatures, approximate statistics,
random samples, streams with state) have none.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Map of job name to SQL text for every ``.sql`` file in this package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
