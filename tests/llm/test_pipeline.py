import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tests.llm.corpus import random_text, table
from tests.support import collect_sorted_rows
from tests.test_lost_executors import lose_executor_state

BENCHMARK_ITEM = random_text("item", 20)
ROWS = [
    (1, random_text(1, 80), "en"),
    (2, random_text(1, 80).upper(), "en"),
    (3, random_text(1, 79), "en"),
    (4, f"{random_text(4, 40)} {BENCHMARK_ITEM}", "en"),
    (5, random_text(5, 40, "αβγδ"), None),
    (6, None, "en"),
    (7, "", "en"),
    (8, random_text(8, 100_000), "en"),
    (9, random_text(9, 40), None),
    (9, random_text(9, 40), None),
    (None, random_text(10, 40), "en"),
]


def write_folder(spark, data_dir, rows):
    docs = table(spark, "doc_id long, text string, lang string", rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_each_stage_drops_expected_rows_despite_executor_loss(
    spark, tmp_path, destination, monkeypatch
):
    docs = write_folder(spark, tmp_path, ROWS)
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lose_executor_state(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_simulate_executor_loss)
    tokens = corpus_pipeline.run(spark, str(tmp_path), destination)
    stages = [
        spark.read.parquet(f"{destination}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        [doc_id for doc_id, in collect_sorted_rows(stage, "doc_id")] for stage in stages
    ] == [
        [None, 1, 2, 3, 4, 8, 9, 9],
        [None, 2, 3, 4, 8, 9],
        [None, 2, 4, 8, 9],
        [None, 2, 8, 9],
        [None, 2, 8, 9],
    ]
    assert all(
        stage.dtypes == docs.dtypes
        and set(collect_sorted_rows(stage)) <= set(collect_sorted_rows(docs))
        for stage in stages[:-1]
    )
    assert all(len(row.ids) == 4 * row.n_tokens > 0 for row in tokens.collect())


@pytest.mark.parametrize("rows", [[], [(None, None, None)]], ids=["empty", "nulls"])
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, rows):
    write_folder(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
