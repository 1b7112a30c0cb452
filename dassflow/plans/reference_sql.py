"""Reference SQL for DuckDB that states what several jobs return.

Each query lives in ``sql/<job>.sql`` and may pull in shared pieces, written
``{piece}``, from the files named in ``FRAGMENTS`` (scored rows, decoded
rows, classified and typed export lines, the as-coded rows). The SQL reads
the stored tables registered as views under their own names and is used to
check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# A piece comes before those that it holds itself.
FRAGMENTS = ("current_scores", "scored_rows", "decoded_rows", "severity_positions", "report_means", "classified_export_lines", "typed_export_rows", "as_coded_rows")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The DuckDB SQL of job ``name`` with its shared pieces filled in."""
    text = _text(name)
    for piece in FRAGMENTS:
        marker = "{" + piece + "}"
        if marker in text:
            text = text.replace(marker, _text(piece).strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
