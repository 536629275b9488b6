"""Reference implementations of the jobs in DuckDB SQL, used as a specification and in tests.

The statements are stored next to the jobs, in ``plans/sql`` and ``streaming/sql``, and favour clear
correctness over speed. A statement declares its dependencies on its first line: ``-- uses: a, b``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load statements by name, with dependencies as CTEs. They query views named after the raw tables."""
    sql_dirs = [
        _PACKAGE_DIR / "plans" / "sql",
        _PACKAGE_DIR / "streaming" / "sql",
        *extra_dirs,
    ]
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        dependencies = (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in resolve_dependencies(dependency.strip())
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(sql_by_name)}
