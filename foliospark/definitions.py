"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package has a `sql` directory with simple, unoptimized implementations of its queries. The
tests validate the Spark jobs against them. A file may select from any other file by name, and a
`-- doubles:` line lists the exact numeric columns that are cast to double in the output.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    direct_deps = [
        table for table in dict.fromkeys(table_refs) if table in definitions()
    ]
    all_deps = [dep for table in direct_deps for dep in resolve_dependencies(table)]
    return [*dict.fromkeys(all_deps), name]


def final_select(name: str) -> str:
    """Build a definition's final SELECT, casting its `-- doubles:` columns to double."""
    double_columns = " ".join(
        re.findall(r"^-- doubles: (.*)$", definitions()[name], re.MULTILINE)
    )
    casts = [
        f'"{column}"::VARCHAR::DOUBLE AS "{column}"'
        for column in re.findall(r"\w+", double_columns)
    ]
    replace_clause = f" REPLACE ({', '.join(casts)})" if casts else ""
    return f"SELECT *{replace_clause} FROM {name}"


def standalone_sql(name: str) -> str:
    """Build one statement with dependencies as CTEs, requiring only views of the input tables."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{definitions()[dep]})"
        for dep in resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + final_select(name)
