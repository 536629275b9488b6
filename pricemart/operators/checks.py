"""Declarative data quality checks, with queries for failing rows and failure counts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.evaluation import literal_dataframe, union_all
from pricemart.operators.joins import join_group_aggregates

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

_CHECK_KEY_COLUMNS = ("relation_name", "column_name", "check_type")


@dataclass(frozen=True)
class Check:
    """A rule for one column. For relationship checks, ``parent`` must have a column of the same name."""

    relation_name: str
    column_name: str
    check_type: str
    parent: str | None = None


def not_null(relation: str, *columns: str) -> list[Check]:
    """Declare a not-null check for each column. Empty strings pass."""
    return [Check(relation, column, NOT_NULL) for column in columns]


def unique(relation: str, column: str) -> Check:
    """Declare a uniqueness check for a column. Nulls pass."""
    return Check(relation, column, UNIQUE)


def relationship(relation: str, column: str, parent: str) -> Check:
    """Declare a referential integrity check against a parent relation. Nulls pass."""
    return Check(relation, column, RELATIONSHIPS, parent)


def explode_null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each row once per null value in ``columns``, naming the null column in ``column_name``."""
    null_names_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    any_null = " OR ".join(f"{column} IS NULL" for column in columns)
    return df.where(any_null).selectExpr(
        f"explode(array_compact(array({null_names_sql}))) AS column_name", "*"
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null value in a column."""
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS occurrences"))
    )


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values with their ``occurrences``."""
    return value_counts(df, column).where("occurrences > 1")


def missing_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the non-null keys missing from ``parent``, with their ``occurrences`` in ``child``.

    Keys are aggregated before the join, so a hot key cannot skew it.
    """
    return value_counts(child, column).join(
        parent.select(column).distinct(), column, "left_anti"
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows of ``child`` whose non-null key is missing from ``parent``."""
    orphan_keys = missing_keys(child, column, parent).select(column)
    return join_group_aggregates(child, orphan_keys, [column], "left_semi")


def _check_expressions(check: Check, in_parent: bool) -> tuple[str, str]:
    """Return the SQL for a check's row filter and for the values it groups and counts."""
    column = check.column_name
    labels = ", ".join(f"'{getattr(check, field)}'" for field in _CHECK_KEY_COLUMNS)
    if check.check_type == NOT_NULL:
        return f"{column} IS NULL", f"{labels}, '', false"
    return f"{column} IS NOT NULL", f"{labels}, string({column}), {in_parent}"


def count_failures(
    spark: SparkSession,
    relations: Mapping[str, DataFrame],
    checks: Sequence[Check],
    precomputed_counts: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Run all checks in one query, returning one row per check with its ``failures`` and ``status``.

    Each relation is scanned once, and all relations feed one aggregation, which also matches parent
    keys to child keys. Uniqueness checks count duplicated values; the others count rows.
    Checks in ``precomputed_counts`` use the given failure count and need no scan.
    """
    precomputed_counts, exprs_by_relation = precomputed_counts or {}, defaultdict(list)
    pending = [check for check in checks if check not in precomputed_counts]
    for check in pending:
        exprs_by_relation[check.relation_name].append(
            _check_expressions(check, in_parent=False)
        )
        if check.parent:
            exprs_by_relation[check.parent].append(
                _check_expressions(check, in_parent=True)
            )
    stacked_dfs = [
        relations[name]
        .where(" OR ".join(condition for condition, _ in check_exprs))
        .selectExpr(
            f"stack({len(check_exprs)}, {', '.join(', '.join(row) for row in check_exprs)})"
        )
        .toDF("wanted", *_CHECK_KEY_COLUMNS, "value", "in_parent")
        .where("wanted")
        for name, check_exprs in exprs_by_relation.items()
    ]
    failures_sql = f"""CASE WHEN check_type = '{UNIQUE}' THEN bigint(count(*) > 1)
                        WHEN bool_or(in_parent) THEN 0 ELSE count(*) END AS failures"""
    failure_dfs = (
        [
            union_all(stacked_dfs)
            .groupBy(*_CHECK_KEY_COLUMNS, "value")
            .agg(F.expr(failures_sql))
        ]
        if pending
        else []
    )
    initial_counts = literal_dataframe(
        spark,
        [
            {**vars(check), "failures": precomputed_counts.get(check, 0)}
            for check in checks
        ],
        "relation_name string, column_name string, check_type string, failures bigint",
    )
    return (
        union_all([initial_counts, *(df.drop("value") for df in failure_dfs)])
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(F.expr("sum(failures) AS failures"))
        .withColumn("status", F.expr("if(failures = 0, 'pass', 'fail')"))
    )
