"""Test each corpus pipeline stage and the behaviour shared by all corpus jobs."""

from collections import Counter

import pytest

import corpus_pipeline
from pricemart.cli import build_parser
from pricemart.llm import jobs
from pricemart.llm.near_duplicates import group_near_duplicates
from pricemart.operators.evaluation import materialize

DOCUMENT_JOBS = [name for name in jobs.__all__ if name != "nearest_embeddings"]

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_every_stage_takes_effect_on_edge_cases(spark, odd_dir):
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    docs_df = jobs.read_documents(spark, odd_dir)
    for _, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, odd_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            Counter(result_df.collect()) < Counter(docs_df.collect())
            and result_df.count() > 0.7 * docs_df.count()
        )
        docs_df = result_df
    doc_ids = [row.doc_id for row in docs_df.collect()]
    assert docs_df.select("text").distinct().count() == len(doc_ids)
    assert group_near_duplicates(docs_df).where("NOT kept").isEmpty()
    first_chunks = pack(spark, docs_df, odd_dir).where("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(doc_ids)


def test_pipeline_handles_empty_table(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_job_handles_empty_table(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).collect() == []


def test_jobs_are_exposed_as_cli_commands():
    parser = build_parser({name: getattr(jobs, name) for name in jobs.__all__})
    args = parser.parse_args(
        ["packed_pieces", "--data-dir", "corpus", "--tokenizer-dir", "words"]
    )
    assert vars(args) == {
        "job": "packed_pieces",
        "data_dir": "corpus",
        "tokenizer_dir": "words",
    }
