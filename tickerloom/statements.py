"""Reference SQL defining each job's expected output, for checking the Spark code against DuckDB.

Each statement is in the ``sql`` directory next to its job. A statement declares its dependencies
in a ``-- uses:`` line and selects from them like tables. The library itself never runs this SQL.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def parse_dependencies(sql: str) -> list[str]:
    """Return the statement names declared in the ``-- uses:`` lines of ``sql``."""
    lines = (
        line.removeprefix(USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(USES_DIRECTIVE)
    )
    return [name.strip() for line in lines for name in line.split(",")]


def build_standalone_sql(sql: str) -> str:
    """Inline the statement's transitive dependencies as CTEs, so it reads only the raw tables."""
    files, ctes = statement_files(), {}

    def add_dependencies(statement: str) -> None:
        for name in parse_dependencies(statement):
            if name not in ctes:
                body = files[name].read_text()
                add_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    add_dependencies(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql
