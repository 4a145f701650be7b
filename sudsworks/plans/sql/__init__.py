"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file is written against the raw tables by name (``pos_receipts``,
``customer_exports``, ``expense_sheets``, ``catalog_items``,
``holiday_calendar``, ``order_requests``) and starts with a line
``-- needs: <fragments>`` naming the shared common table expressions it uses:
``receipts`` (clean receipts), ``customers`` (clean customer records, and
``latest_customers``) and ``expenses`` (``ledger`` and ``page_expenses``). The
SQL is an independent statement of each result, used to test the Spark jobs
with their default parameters.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
FRAGMENTS = {"receipts": "_receipts.sql", "customers": "_customers.sql", "expenses": "_expenses.sql"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


@cache
def reference_sql(name: str) -> str:
    """The complete reference statement for job ``name``."""
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    header, body = lines[0], "\n".join(lines[1:]).strip()
    needs = [n.strip() for n in header.removeprefix("-- needs:").split(",") if n.strip()]
    ctes = [_strip_comments((HERE / FRAGMENTS[n]).read_text()).strip() for n in needs]
    if not ctes:
        return body if body.upper().startswith("SELECT") else "WITH " + body
    if body.upper().startswith("SELECT"):
        return "WITH " + ",\n".join(ctes) + "\n" + body
    return "WITH " + ",\n".join(ctes) + ",\n" + body


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
