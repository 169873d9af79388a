"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` computes the result of the query of that name over the
store tables registered as views under their table names. The tests run
these with DuckDB on the sample data and compare them with the Spark jobs.
A file may reuse another one's result by writing ``@other_name`` where a
table would go; ``load`` inlines it as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"@([a-z_][a-z0-9_]*)")


def names() -> list[str]:
    """Query names with expected-result SQL (files starting with ``_`` are shared parts)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: f"({load(m.group(1))})", text).strip().rstrip(";")
