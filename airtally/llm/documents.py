"""Shared conventions and helpers for document DataFrames.

Null text is treated as an empty string. Documents are keyed by id and text hash, so different texts
with null or duplicate ids get separate results, while exact duplicate rows count as one document.
Operators work on their own projection of the input to avoid column name collisions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.scratch import save_with_metrics


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z regardless of locale, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(id_col: str, text_col: str) -> Column:
    """Return the non-null composite key column `doc`, which sorts by `doc.id`, nulls first."""
    text_hash = F.xxhash64(null_to_empty(text_col))
    return F.struct(F.col(id_col).alias("id"), text_hash.alias("variant")).alias("doc")


def select_group_representatives(
    docs_df: DataFrame, candidates_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of `docs_df` for the minimum `doc` of each `group` in `candidates_df`."""
    representatives_df, metrics = save_with_metrics(
        candidates_df.groupBy("group").agg(
            F.min("doc").alias("doc"), F.count("*").alias("rows")
        ),
        tied=F.count_if(F.col("rows") > 1),
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), document_key(id_col, text_col)
    )
    keyed_df = keyed_df.join(representatives_df.select("doc"), "doc", "semi")
    return (keyed_df.dropDuplicates(["doc"]) if metrics["tied"] else keyed_df).select(
        "row.*"
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows (never more) by hashing `key`. Keep all if there are fewer."""
    n_buckets = 1 << 40
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
    fraction = max_rows / max(df.count(), max_rows)
    return (
        df.filter(bucket < fraction * n_buckets)
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
