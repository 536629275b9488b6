"""Jobs that update an existing warehouse and report the impact on its published metrics."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import LOOKBACK_DAYS
from pricemart.operators.evaluation import run_concurrently, union_all
from pricemart.plans.build import RELATIONS, STAGES, Build, Relation, append_loads
from pricemart.plans.load import LOOKUPS, load_lookup_files
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "rebuild_after_lookups",
    "rebuild_report",
    "reload_lookups",
    "restate_reports",
]

REPORTS = tuple(relation.name for relation in STAGES[-1])

_SUMMARY_KEY = ("price_date", "fueltype_name", "product_category", "brand")
_SUMMARY_METRICS = ("station_count", "avg_price", "lowest_price", "highest_price")


def _stored(warehouse: Warehouse, name: str) -> DataFrame:
    relation = RELATIONS[name]
    if relation.kept_as == "view":
        return relation.derive(warehouse.read(relation.layer, *relation.inputs))
    return warehouse.read(relation.layer, name)


def _rebuild(warehouse: Warehouse, relation: Relation) -> DataFrame:
    df = relation.derive(*(_stored(warehouse, name) for name in relation.inputs))
    return warehouse.publish(relation.layer, relation.name, df)


def rebuild_report(spark: SparkSession, warehouse_dir: str, report: str) -> DataFrame:
    """Rebuild and return one of the four reports using only the stored fact and dimension tables."""
    if report not in REPORTS:
        raise ValueError(f"{report!r} is none of the reports {', '.join(REPORTS)}")
    return _rebuild(Warehouse(spark, warehouse_dir), RELATIONS[report])


def _depends_on_lookups(name: str) -> bool:
    if name in LOOKUPS or name not in RELATIONS:
        return False
    return any(
        upstream in LOOKUPS or _depends_on_lookups(upstream)
        for upstream in RELATIONS[name].inputs
    )


def rebuild_after_lookups(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild only the relations downstream of the lookups from stored tables, and return their row counts.

    The fact table needs no rebuild because its keys are computed rather than looked up, so a newly
    mapped fuel also appears in the reports for historical dates.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for stage in STAGES:
        run_concurrently(
            spark,
            *(
                partial(_rebuild, warehouse, relation)
                for relation in stage
                if _depends_on_lookups(relation.name)
            ),
        )
    return union_all(
        [
            _stored(warehouse, name).selectExpr(
                f"'{name}' AS relation_name", "count(*) AS row_count"
            )
            for name in filter(_depends_on_lookups, RELATIONS)
        ]
    )


def count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff as multisets and return one row with the new ``row_count``, ``rows_added`` and ``rows_removed``."""
    combined = before.selectExpr("struct(*) AS row", "1 AS old", "0 AS new").union(
        after.selectExpr("struct(*)", "0", "1")
    )
    return (
        combined.groupBy("row")
        .agg(F.expr("sum(old) AS old"), F.expr("sum(new) AS new"))
        .selectExpr(
            "coalesce(sum(new), 0) AS row_count",
            "coalesce(sum(greatest(new - old, 0)), 0) AS rows_added",
            "coalesce(sum(greatest(old - new, 0)), 0) AS rows_removed",
        )
    )


def reload_lookups(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    warehouse_dir: str,
    despite_faults: bool = False,
) -> DataFrame:
    """Reload edited lookups, rebuild downstream relations, and report row changes for every relation.

    The raw price feed is read only to get the row count of its staging view.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    actions = dict.fromkeys(LOOKUPS, "reloaded") | dict.fromkeys(
        filter(_depends_on_lookups, RELATIONS), "rebuilt"
    )
    before = {name: _stored(warehouse, name) for name in actions}
    load_lookup_files(spark, csv_dir, warehouse_dir, despite_faults)
    rebuild_after_lookups(spark, warehouse_dir)

    def summarize_changes(name: str) -> DataFrame:
        df = (
            feeds.read("prices_raw")
            if name == "stage_prices"
            else _stored(warehouse, name)
        )
        if name in actions:
            counts = count_row_changes(before[name], df)
        else:
            counts = df.selectExpr(
                "count(*) AS row_count", "0L AS rows_added", "0L AS rows_removed"
            )
        action = actions.get(name, "untouched")
        return counts.selectExpr(
            f"'{name}' AS relation_name", f"'{action}' AS action", "*"
        )

    return warehouse.publish(
        "audit",
        "lookup_reload",
        union_all([summarize_changes(name) for name in RELATIONS]),
    )


def summary_restatements(
    before: DataFrame, after: DataFrame, run_date: date
) -> DataFrame:
    """Return the daily summary rows dated before ``run_date`` that were added, removed or restated."""

    def select_history(summary: DataFrame, name: str) -> DataFrame:
        key = F.struct(*_SUMMARY_KEY).alias("key")
        metrics = F.struct(*_SUMMARY_METRICS).alias(name)
        return summary.where(f"price_date < DATE'{run_date}'").select(key, metrics)

    return (
        select_history(before, "old")
        .join(select_history(after, "new"), "key", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "key.*",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'restated')) AS change_type",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in _SUMMARY_METRICS
                for side in ("old", "new")
            ),
        )
    )


def build_and_compare(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily build on an existing warehouse and write the resulting ``summary_restatements``."""
    before = _stored(warehouse, "daily_price_summary")
    Build(append_loads(feeds, warehouse), warehouse, run_date, lookback_days).run()
    restatements = summary_restatements(
        before, _stored(warehouse, "daily_price_summary"), run_date
    )
    return warehouse.publish("audit", "summary_restatements", restatements)


def restate_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load a new station list and the day's prices, and return the published metrics that changed.

    A rebrand applies to a station's entire history. A delisted station is dropped from the summary but
    stays in the fact table, and a newly listed station is backfilled only within the lookback window.
    """
    feeds = Feeds(spark, data_dir)
    return build_and_compare(
        feeds, Warehouse(spark, warehouse_dir), run_date or feeds.today(), lookback_days
    )
