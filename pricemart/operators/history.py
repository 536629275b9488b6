"""SCD Type 2 history: one row per version of a key's attributes, with its validity period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str], time_column: str
) -> DataFrame:
    """Convert snapshots, one per key and load, into versions with ``valid_from`` and ``valid_to``.

    A version ends when any of ``tracked_columns`` changes, using null-safe comparison. A key that is
    missing from a load keeps its version open. Each window partition holds one row per load.
    """
    key_window = Window.partitionBy(key).orderBy(time_column)
    attributes = F.struct(*tracked_columns)
    return (
        snapshots.withColumn(
            "_same", attributes.eqNullSafe(F.lag(attributes).over(key_window))
        )
        .where("NOT _same")
        .select(
            key,
            *tracked_columns,
            F.col(time_column).alias("valid_from"),
            F.lead(time_column).over(key_window).alias("valid_to"),
        )
    )


def merge_scd2_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Merge one or more later loads into an existing history.

    Snapshots that are no newer than their key's open version are ignored, so the merge is
    idempotent. Closed versions are passed through without a shuffle.
    """
    open_versions = history.where("valid_to IS NULL").selectExpr(
        key, *tracked_columns, f"valid_from AS {time_column}", "valid_from AS _opened"
    )
    incoming = snapshots.select(key, *tracked_columns, time_column)
    candidates = (
        open_versions.unionByName(incoming, allowMissingColumns=True)
        .withColumn("_since", F.max("_opened").over(Window.partitionBy(key)))
        .where(f"_opened IS NOT NULL OR _since IS NULL OR {time_column} > _since")
    )
    return history.where("valid_to IS NOT NULL").unionByName(
        build_scd2_history(candidates, key, tracked_columns, time_column)
    )
