"""End-to-end jobs over export folders.

Each job takes a SparkSession and the folder holding the export tables (one
``<table>.parquet`` per table) and returns a DataFrame. Where a job's result can
be stated in plain SQL, the statement sits beside the job as ``<name>.sql``;
the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``.

    A statement may build on another one by naming it as ``{{other}}``; the
    named statement is inlined as a subquery.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = reference_sql(text[start + 2:end].strip())
        text = text[:start] + inner + text[end + 2:]
    return text
