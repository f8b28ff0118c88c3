"""Plain SQL statements of what the jobs compute, for checking them.

Each ``<job>.sql`` file states one job's result in portable SQL (written for
DuckDB) over the landed tables registered as views under their own names. The
statements share the cleaning steps in ``landing.sql``. They are independent of
the Spark plans and are used by the test suite to compare results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the statements held here."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "landing")


def statement(
    name: str,
    as_of: str = "2026-06-10",
    window_days: int = 14,
    threshold: float = 0.01,
    folder: Path = _HERE,
) -> str:
    """The full SQL text of ``name``, held in ``folder``, with its parameters filled in."""
    shared = (_HERE / "landing.sql").read_text()
    body = (folder / f"{name}.sql").read_text().strip().rstrip(";")
    # A statement may nest another one by name: __OTHER__ is replaced by its body.
    for other in available():
        marker = f"__{other.upper()}__"
        if marker in body:
            body = body.replace(marker, (_HERE / f"{other}.sql").read_text().strip().rstrip(";"))
    text = f"WITH {shared.strip().rstrip(',')}\nSELECT * FROM (\n{body}\n) AS result"
    return (
        text.replace(":as_of", f"DATE '{as_of}'")
        .replace(":window_days", str(int(window_days)))
        .replace(":threshold", repr(float(threshold)))
    )
