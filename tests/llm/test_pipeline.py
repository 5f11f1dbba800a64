"""Integration tests for the corpus pipeline. The credential and duplicates are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtally.folders import create_scratch_folder
from airtally.llm.scratch import save
from tests.llm.corpus import documents, collect_sorted_rows


def test_each_stage_affects_only_targeted_rows(spark, sample_dir, sample_texts):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")["doc_id", "toxic"].collect()
    )
    toxic_text = " ".join(
        sample_texts[doc_id] for doc_id, label in labels.items() if label == 1
    )
    long_text = " ".join(f"word{i}" for i in range(200))
    rows = [
        (1, toxic_text),
        (2, "Same text"),
        (3, "same TEXT"),
        (4, long_text),
        (5, f"{long_text} more"),
    ]
    rows += [(6, "my password=hunter2hunter2 é"), (7, None)]
    rows += [(8, "twice"), (8, "twice"), (None, "x")]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [
        [None, 2, 3, 4, 5, 6, 7, 8, 8],
        [None, 3, 4, 5, 6, 7, 8],
        [None, 3, 4, 6, 7, 8],
        [None, 3, 4, 6, 7, 8],
    ]
    assert collect_sorted_rows(
        docs.filter("doc_id IN (3, 6, 7)"), "doc_id", "text", "n_chars", "row"
    ) == [
        (3, "same TEXT", 9, "extra"),
        (6, "my password=[SECRET] é", 22, "extra"),
        (7, None, None, "extra"),
    ]
    packed = corpus_pipeline.packed(spark, docs, sample_dir)
    assert collect_sorted_rows(packed, "doc_id", "sequence_id") == [
        (doc_id, 0) for doc_id in ids_by_stage[-1]
    ]


@pytest.mark.parametrize("name", ["toxicity", "secret_scan", "packing"])
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), sample_dir
        ).count()
        == 0
    )


def test_pipeline_removes_toxic_documents_and_duplicates(
    spark, sample_dir, sample_texts
):
    scratch_root = create_scratch_folder(spark, "test").parent
    existing_tables = scratch_root.children()
    output_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    }
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    toxic_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(labels.filter("toxic = 1"), "doc_id")
    }
    assert len(output_ids & toxic_ids) <= 0.15 * len(toxic_ids)
    assert (
        len({sample_texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        >= 0.7 * len(sample_texts)
    )
    scratch_dfs = [
        spark.read.parquet(table.path)
        for table in scratch_root.children()
        if table not in existing_tables
    ]
    assert scratch_dfs and not any("text" in df.columns for df in scratch_dfs)
