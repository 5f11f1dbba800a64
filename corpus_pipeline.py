"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage and
`sf_dir` is the data folder. Every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import drop_materialized
from airtally.llm.documents import lower_ascii
from airtally.llm.exact_dedup import drop_exact_duplicates
from airtally.llm.jobs import packing_layout
from airtally.llm.minhash import MinHash
from airtally.llm.near_dedup import drop_near_duplicates
from airtally.llm.randomness import RandomnessModel, labelled_samples
from airtally.llm.scratch import save_step
from airtally.llm.secret_scan import SecretScanner
from airtally.llm.toxicity import ToxicityModel, drop_toxic
from airtally.sources.tables import Tables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the data folder's labelled documents."""
    tables = Tables(spark, sf_dir)
    model = ToxicityModel.train(
        tables.as_written("documents"), tables.as_written("labels")
    )
    return drop_toxic(docs, model)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, normalise=lower_ascii, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified texts. No documents are dropped."""
    scanner = SecretScanner(spark, RandomnessModel.train(labelled_samples(docs)))
    scanned = docs.select(
        F.struct("*").alias("row"), scanner.redact("text").alias("text")
    )
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    output_row = F.when(F.col("text") != F.col("row.text"), redacted_row).otherwise(
        F.col("row")
    )
    return scanned.select(output_row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    After each stage, its intermediate tables and the previous result are deleted, so the shared
    folder only needs space for one stage at a time. The source documents are never modified.
    """
    docs = Tables(spark, sf_dir).as_written("documents")
    for _, stage in STAGES:
        result = save_step(stage, spark, docs, sf_dir)
        drop_materialized(docs)
        docs = result
    return docs
