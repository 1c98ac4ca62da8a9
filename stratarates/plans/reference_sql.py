"""Reference SQL for the jobs, as plain SQL over the raw tables.

Each ``<stage>.sql`` file in this folder is one SELECT that states what a
stage returns; its first line ``-- uses: a, b`` names the stages it reads
besides the raw tables.  ``reference_sql(name)`` chains a stage and the
stages it needs into one ``WITH`` query, which tests run on DuckDB over the
same Parquet tables and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _stage(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    first, _, body = text.partition("\n")
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    else:
        body = text
    return uses, body.strip().rstrip(";")


def export_sql(name: str) -> str:
    """Like ``reference_sql``, with the rows of the finished daily export in
    place of the current published counts."""
    return reference_sql(name, {"current_daily_counts": "export_days"})


def reference_sql(name: str, instead: dict[str, str] | None = None) -> str:
    """One SQL query for stage ``name`` with its stages as common table expressions.

    ``instead`` names stages whose place another one takes."""
    swaps = instead or {}
    order: list[str] = []
    seen: set[str] = set()

    def visit(stage: str) -> None:
        if stage in seen:
            return
        seen.add(stage)
        for dep in _stage(swaps.get(stage, stage))[0]:
            visit(dep)
        order.append(stage)

    visit(name)
    ctes = [f"{s} AS (\n{_stage(swaps.get(s, s))[1]}\n)" for s in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
