"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_random = random.Random(7)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "12345 67890 !!!",
    "One two",
    "ONE   two\n",
    "same same same same same same",
    "line one\nline one\n\n\n \n \nline one\r\nline two\nline one",
    "Éa ÉA İstanbul ΣΟΦΟΣ straße é ́e",
    "no break wide line\u0085next\x1cfile\x00nul",
    "漢字かな交じり文 🙂👩‍👩‍👧 ١٢٣ مرحبا",
    "it's we'll they're I'M  <|endoftext|> x<|startoftext|>y <|endof",
    "#*$%&|<> a#b \\ \"quoted\" 'single'",
    "a" * 30_001,
    " " * 20_000 + "x",
    "".join(_random.choices("abcdeft", k=3_000)),
    " ".join(
        "".join(_random.choices("aeinrst", k=_random.randint(1, 4)))
        for _ in range(40_000)
    ),
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row words word count score kept position digest node keys size length ids shard slot n_words "
    "fit reason rest place draw copy verdict held_out component_id"
).split() + ["odd.name"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return spark.createDataFrame(_to_arrow_table(rows))


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write rows as the ``documents`` table, adding ``CLASHING_COLUMNS``, and return the data directory."""
    table = _to_arrow_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)
