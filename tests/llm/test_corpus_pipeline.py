"""End-to-end tests for the corpus pipeline stages."""

import random

import corpus_pipeline
from recprep.runtime import create_literal_df
from tests.llm.corpus import create_documents_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, data_dir, docs: list[tuple], benchmark_text: str) -> dict:
    docs_df = create_documents_df(
        spark, [(*row, "xx", None, None) for row in docs], CORPUS_SCHEMA
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert [
        stage_df.count()
        for stage_df in run_pipeline(spark, tmp_path, [], "passage").values()
    ] == [0] * 5
