"""Removing boilerplate: lines that recur in many documents.

Only hashes and positions of lines are shuffled for counting. The texts move once, to meet the list
of positions that each of them loses. Everything is a built-in function.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import WHITESPACE
from airtally.llm.documents import document_key, lower_ascii, null_to_empty
from airtally.llm.scratch import save
from airtally.operators.keyed import skew_safe_join


def drop_frequent_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 5,
    min_length: int = 40,
) -> DataFrame:
    """For every row: its id, `n_lines`, `n_dropped` and the remaining lines as `kept_text`.

    Lines end at `\\n`, and are compared without ASCII white space at their ends and with A-Z in
    lower case. A line of `min_length` such characters or more that is in `min_documents` documents
    or more is dropped everywhere but in the one with the largest id, which keeps all its copies.

    A null or empty text is one empty line. Null ids rank lowest. Repeated rows count as one
    document and get the same result. Other columns are ignored, the work on a text is linear in its
    length, and an empty table gives no rows.
    """
    texts = docs.select(
        document_key(id_col, text_col), null_to_empty(text_col).alias("text")
    )
    lines = save(_hash_lines(texts, min_length))
    frequent = (
        lines.select("line_hash", "doc")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    losses = (
        skew_safe_join(lines, frequent, ["line_hash"])
        .filter(F.col("doc") != F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("position").alias("dropped"))
    )
    return _reassemble_texts(texts.join(save(losses), "doc", "left"), id_col)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE.decode()))
    line_hash = F.unhex(F.substring(F.sha2(lower_ascii(stripped), 256), 1, 32))
    return lines.filter(F.length(stripped) >= min_length).select(
        "doc", "position", line_hash.alias("line_hash")
    )


def _reassemble_texts(texts: DataFrame, id_col: str) -> DataFrame:
    split = texts.select(
        "doc",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("gone"),
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept_lines = F.transform(staying, lambda position: F.get("lines", position))
    return split.select(
        F.col("doc.id").alias(id_col),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("gone").cast("bigint").alias("n_dropped"),
        F.array_join(kept_lines, "\n").alias("kept_text"),
    )
