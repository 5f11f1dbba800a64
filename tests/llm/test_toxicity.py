"""The toxic phrases in these tests are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.documents import bounded_sample
from airtally.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f" {phrase} ".join(generate_text(10 * seed + part, 15) for part in range(4))


def train_model(spark, texts: list[str], labels: list[tuple]) -> ToxicityModel:
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int").withColumn(
        "text", F.lit(1)
    )
    return ToxicityModel.train(documents(spark, enumerate(texts)), labels_df)


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train on a toxic unigram, an order-sensitive toxic bigram and a heavily duplicated text."""
    phrases = ["zorblax", "sour grape", "grape sour", "sour milk", "red grape", "tree"]
    texts = [make_text_with_phrase(n, phrases[n % 6]) for n in range(360)] + [
        make_text_with_phrase(0, "zorblax")
    ] * 300
    labels = [(n, int(n % 6 < 2 or n >= 360)) for n in range(660)]
    return train_model(
        spark, texts, [*labels, (0, 1), (1, 0), (2, None), (None, 1), (9999, 1)]
    )


def test_model_detects_words_phrases_and_inflections_and_ignores_duplicates(
    spark, model
):
    toxic_texts = [
        make_text_with_phrase(900, phrase)
        for phrase in ("zorblax", "ZORBLAXES!", "sour grape")
    ]
    clean_texts = [
        make_text_with_phrase(900, "grape sour"),
        make_text_with_phrase(0, "tree"),
        "unseen 漢字",
    ]
    results = scores(spark, model, toxic_texts + clean_texts)
    assert min(results[:3]) > 0.7 > max(results[3:])


def test_long_texts_are_scored_in_full_and_empty_texts_score_low(spark, model):
    long_text = generate_text(1, 100_000) + " zorblax" * 10_000
    null_score, empty_score, punctuation_score, long_score = scores(
        spark, model, [None, "", "?!", long_text]
    )
    assert (
        0 <= null_score == empty_score == punctuation_score < 0.3
        and 0.7 < long_score <= 1
    )


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    clean_rows = [(None, "tree"), (1, None), (2, "tree"), (2, "tree")]
    docs_df = documents(spark, [*clean_rows, (3, "you zorblax")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows
    assert drop_toxic(documents(spark, []), model).count() == 0


def test_missing_classes_give_constant_scores(spark):
    texts = ["one text", "another"]
    assert scores(spark, train_model(spark, [], []), texts) == [0.5, 0.5]
    assert max(scores(spark, train_model(spark, texts, [(0, 0), (1, 0)]), texts)) < 0.1
    assert min(scores(spark, train_model(spark, texts, [(0, 1), (1, 1)]), texts)) > 0.9


def test_bounded_sample_respects_size_limit(spark):
    assert 400 < bounded_sample(spark.range(50_000), "id", 500).count() <= 500
    assert bounded_sample(spark.range(500), "id", 500).count() == 500


def test_held_out_precision_and_recall_are_high_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    result = (
        jobs.toxicity_scores(spark, str(data_dir))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    held_out = labels.join(result, "doc_id").query("held_out")
    true_positives = (held_out["toxic"] & held_out["predicted"]).sum()
    assert (
        true_positives >= 0.85 * held_out["toxic"].sum()
        and true_positives >= 0.95 * held_out["predicted"].sum()
    )

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels.drop(held_out.index).to_parquet(tmp_path / "labels.parquet", index=False)
    rerun_result = (
        jobs.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rerun_result["score"].tolist() == pytest.approx(result["score"].tolist())
