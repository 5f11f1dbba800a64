"""Keyword search over indexed broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import words
from airtally.functions.times import utc_date


def count_title_hits(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count documents with a case-insensitive, whole-word title match by term, date and station."""
    search_terms = F.lit([term.lower() for term in terms])
    return (
        documents.groupBy(utc_date("aired_at").alias("air_date"), "radio", "title")
        .count()
        .withColumn("term", F.explode(F.array_intersect(words("title"), search_terms)))
        .groupBy("term", "air_date", "radio")
        .agg(F.sum("count").alias("hits"), F.count("*").alias("titles"))
    )
