"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "id",
    "node",
    "group",
    "kept",
    "score",
    "start",
    "length",
    "key",
    "rank",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition `doc_id`/`text` DataFrame, plus columns to test name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an ble chi dor é fen gu hal ing jo ka lu mer ñu os pra".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_first(map(tuple, df.select(*columns or df.columns).collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_edge_case_texts() -> list[str]:
    """Generate random tokenizer edge cases mixing whitespace, Unicode marks and special tokens."""
    rng = random.Random(7)
    parts = [
        *" \n\t\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301",
        *"a Word don't 'll ΟΔΟΣ İ é à ß 漢字 😀 12 ٣ ... <|endoftext|> <|startoftext|> <|".split(),
        *[" ", " ", "\n\n"] * 3,
    ]
    return [
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)),
    ]
