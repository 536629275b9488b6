"""Export plain CSV and JSON files to fixed paths for external tools."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricemart.sources import files

# Spark's CSV defaults trim values and escape quotes with a backslash; these options preserve the values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {"csv": _CSV_OPTIONS, "json": _JSON_OPTIONS, "text": {}}
_EXTENSIONS = {"csv": "csv", "json": "json", "text": "jsonl"}

# Multiline CSV files are not splittable, so cap the size of each file.
_RECORDS_PER_FILE = 250_000


@dataclass(frozen=True)
class Export:
    """An export directory, such as ``<folder>/prices.csv``, that holds the latest snapshot of a dataset.

    Use the ``text`` format for rows that are already serialized as JSON Lines.
    """

    spark: SparkSession
    folder: str
    name: str
    file_format: str

    @property
    def path(self) -> str:
        """The path of the published export."""
        return f"{self.folder}/{self.name}.{_EXTENSIONS[self.file_format]}"

    def exists(self) -> bool:
        """Return whether the export exists."""
        return files.exists(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a staging path and swap it in, archiving the previous export under ``_versions``.

        Readers never see duplicate or partial output, and a failed write leaves the previous export intact.
        """
        version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        version_path = f"{self.folder}/_versions/{self.name}/{version_id}"
        writer = df.write.options(
            maxRecordsPerFile=_RECORDS_PER_FILE, **_FORMAT_OPTIONS[self.file_format]
        )
        writer.save(f"{version_path}-draft", self.file_format)
        if self.exists():
            files.move(self.spark, self.path, f"{version_path}-replaced")
        files.move(self.spark, f"{version_path}-draft", self.path)

    def counted(self) -> DataFrame:
        """Read the export back and return one row with its ``row_count``, excluding headers."""
        if self.file_format == "csv":
            records = self.spark.read.options(**_CSV_OPTIONS).csv(self.path)
        else:
            records = self.spark.read.text(self.path)
        return records.selectExpr("count(*) AS row_count")
