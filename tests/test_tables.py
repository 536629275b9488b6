"""Table writes are atomic, and scratch files are written to the shared directory."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricemart.sources import files
from pricemart.sources.exports import Export
from pricemart.sources.files import scratch_path
from pricemart.sources.tables import Table
from tests.builders import make_dataframe
from tests.comparison import assert_rows, physical_plan

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
SCHEMA = "day date, note string"
INITIAL_ROWS = [(MONDAY, "old"), (TUESDAY, "old")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "notes"), "day").replace(
        make_dataframe(spark, SCHEMA, INITIAL_ROWS)
    )


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    spark, table
):
    snapshot = table.read()
    table.replace_partitions(make_dataframe(spark, SCHEMA, [(TUESDAY, "new")]))
    assert_rows(table.read(), [(MONDAY, "old"), (TUESDAY, "new")])
    assert_rows(table.read([str(MONDAY)]), [(MONDAY, "old")])
    assert_rows(snapshot, INITIAL_ROWS)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"day={TUESDAY}"
    ]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "note", F.raise_error("stopped on purpose").cast("string")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(failing_df)
    assert_rows(table.read(), INITIAL_ROWS)


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for _ in range(2):
        table.append(make_dataframe(spark, SCHEMA, [(MONDAY, "more")]), batch_id=0)
    assert_rows(table.read(), [*INITIAL_ROWS, (MONDAY, "more")])


def test_empty_overwrite_preserves_columns(spark, table):
    empty_df = table.replace(make_dataframe(spark, SCHEMA, [])).read()
    assert (empty_df.columns, empty_df.count()) == (["day", "note"], 0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_replayed_batch_is_skipped_after_compaction(spark, table):
    batch_df = make_dataframe(spark, SCHEMA, [(MONDAY, "more")])
    table.append(batch_df, batch_id=3).replace(table.read()).append(
        batch_df, batch_id=3
    )
    assert_rows(table.read(), [*INITIAL_ROWS, (MONDAY, "more")])
    assert len(table.read().inputFiles()) == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/pricemart-app/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_stream_with_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path / "notes"))
    source_dir = str(tmp_path / "landed")
    make_dataframe(spark, SCHEMA, INITIAL_ROWS).write.parquet(source_dir)
    writer = (
        spark.readStream.schema(SCHEMA)
        .parquet(source_dir)
        .writeStream.foreachBatch(table.append)
    )
    for checkpoint in ("first", "first", "fresh"):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / checkpoint)
        )
        query.awaitTermination()
    assert_rows(table.read(), INITIAL_ROWS * 2)


def test_current_version_is_resolved_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "matching_names")
    table = Table(spark, str(tmp_path / "numbers"))
    for number in range(9):
        assert_rows(table.replace(spark.range(number, number + 1)).read(), [(number,)])


def test_append_manifests_do_not_repeat_all_previous_folders(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for number in range(24):
        table.append(spark.range(number, number + 1, numPartitions=1))
    folder_counts = [
        len(json.loads(file.read_text())["folders"])
        for file in tmp_path.glob("_manifests/*.json")
    ]
    assert len(folder_counts) == 24 and sum(folder_counts) < 4 * 24
    assert_rows(table.read(), [(number,) for number in range(24)])
    assert table.superseded_folders() == []


def test_views_and_overwrites_cover_all_appended_folders(spark, table):
    two_day_rows = [(MONDAY, "more"), (TUESDAY, "more")]
    monday_rows = [(MONDAY, "last")]
    for rows in (two_day_rows, monday_rows, []):
        table.append(make_dataframe(spark, SCHEMA, rows))
    table.publish_as("desk.appended")
    assert_rows(spark.table("desk.appended"), INITIAL_ROWS + two_day_rows + monday_rows)
    table.replace_partitions(make_dataframe(spark, SCHEMA, [(MONDAY, "new")]))
    assert_rows(table.read(), [(MONDAY, "new"), (TUESDAY, "old"), (TUESDAY, "more")])
    table.append(make_dataframe(spark, SCHEMA, monday_rows)).replace(
        make_dataframe(spark, SCHEMA, INITIAL_ROWS)
    )
    assert_rows(spark.table("desk.appended"), INITIAL_ROWS)


def test_published_view_reflects_every_write(spark, table):
    table.publish_as("desk.notes")
    assert_rows(spark.table("desk.notes"), INITIAL_ROWS)
    table.replace_partitions(
        make_dataframe(spark, SCHEMA, [(TUESDAY, "new")]).withColumn(
            "_private", F.lit(1)
        )
    )
    assert_rows(
        spark.newSession().sql("SELECT * FROM desk.notes"),
        [(MONDAY, "old"), (TUESDAY, "new")],
    )
    monday_df = spark.table("desk.notes").where(F.col("day") == MONDAY)
    assert "PartitionFilters: [isnotnull(day" in physical_plan(monday_df)
    table.replace(make_dataframe(spark, SCHEMA, []))
    assert (spark.table("desk.notes").dtypes, spark.table("desk.notes").count()) == (
        table.read().dtypes,
        0,
    )


def test_export_is_idempotent_and_unchanged_by_failed_write(spark, tmp_path):
    export = Export(spark, str(tmp_path), "notes", "csv")
    for _ in range(2):
        export.replace(make_dataframe(spark, SCHEMA, INITIAL_ROWS))
    with pytest.raises(Exception, match="stopped on purpose"):
        export.replace(
            spark.range(1).select(F.raise_error("stopped on purpose").cast("string"))
        )
    assert_rows(
        spark.read.csv(str(tmp_path / "notes.csv"), SCHEMA, header=True), INITIAL_ROWS
    )
