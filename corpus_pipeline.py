"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any statistics it needs on its input documents.
The first three are filters that return the retained rows unchanged, with all their columns. Every
stage returns an empty result for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pricemart.llm.jobs import build_packing_plan, read_documents
from pricemart.llm.language import fit_languages, filter_identified
from pricemart.llm.near_duplicates import drop_near_duplicates
from pricemart.llm.quality import fit_references, filter_by_quality
from pricemart.operators.evaluation import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not clearly in one labelled language.

    A document's own label may be null or wrong, so it is ignored when classifying that document.
    """
    return filter_identified(docs, fit_languages(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or unlike any language's reference prose."""
    return filter_by_quality(docs, fit_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, one row per chunk. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
