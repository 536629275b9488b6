"""Jobs that inspect an existing warehouse without rebuilding it."""

from pyspark.sql import DataFrame, SparkSession

from pricemart.models.mart import Mart
from pricemart.models.quality import checks_on
from pricemart.operators.checks import count_failures
from pricemart.operators.evaluation import literal_dataframe
from pricemart.sources.warehouse import Warehouse

__all__ = ["check_warehouse", "run_sql", "superseded_folders"]


def run_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each stored table registered as a view, such as ``gold_dim_station``."""
    warehouse = Warehouse(spark, warehouse_dir)
    for (layer, name), table in warehouse.tables().items():
        warehouse.publish_view(layer, name, table.read())
    return spark.sql(statement)


def check_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run the declared checks on the staged feeds and the currently stored tables."""
    mart = Mart.over(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    relations = {name: table.read() for (_, name), table in warehouse.tables().items()}
    relations |= {"stage_prices": mart.prices, "stage_stations": mart.stations}
    results = count_failures(
        spark, relations, checks_on(relations, available=relations)
    )
    return warehouse.publish("audit", "check_results", results)


def superseded_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List directories left by superseded or incomplete writes, safe to delete while no job is running."""
    folders = [
        {"layer": layer, "table_name": name, "folder": folder}
        for (layer, name), table in Warehouse(spark, warehouse_dir).tables().items()
        for folder in table.superseded_folders()
    ]
    return literal_dataframe(
        spark, folders, "layer string, table_name string, folder string"
    )
