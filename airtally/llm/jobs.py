"""Predefined corpus jobs for a data directory with `documents`, `labels`, `pages` and `embeddings`.

Each job applies one operator to a full table. Jobs that rewrite text return digests of the output,
so that runs can be compared without transferring the corpus.
"""

import os
from collections.abc import Mapping
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.bpe import BytePairCodec
from airtally.llm.documents import lower_ascii
from airtally.llm.exact_dedup import exact_duplicate_groups
from airtally.llm.line_dedup import drop_frequent_lines
from airtally.llm.max_score import quantise, top_k
from airtally.llm.minhash import MinHash
from airtally.llm.near_dedup import near_duplicate_groups
from airtally.llm.packing import PackingRule, tokenize_and_chunk, pack
from airtally.llm.randomness import RandomnessModel, labelled_samples
from airtally.llm.secret_scan import RANDOM, SecretScanner
from airtally.llm.substring_dedup import drop_repeated_passages
from airtally.llm.toxicity import ToxicityModel
from airtally.llm.url_filter import apply_url_rules
from airtally.sources.tables import Tables

URL_RULES = MappingProxyType(
    {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
        "com/fr/": "allow",
        "com/de/": "block",
    }
)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    rule_map = F.create_map(*(F.lit(text) for rule in rules.items() for text in rule))
    rules_df = spark.range(1).select(
        F.explode(rule_map.cast("map<string, string>")).alias("rule", "verdict")
    )
    verdicts = apply_url_rules(Tables(spark, data_dir).as_written("pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and keep the largest id in each group."""
    docs = _read_documents(spark, data_dir)
    return exact_duplicate_groups(docs, normalise=lower_ascii, keep_largest=True)


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 40+ characters shared by 5+ documents, except in the one with the largest id."""
    cleaned = drop_frequent_lines(
        _read_documents(spark, data_dir), min_documents=5, min_length=40
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document to count its tokens and show the round trip is lossless."""
    codec = BytePairCodec(
        spark, tokenizer_file or get_tokenizer_path("byte_bpe_50k.json")
    )
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    token_ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 3-word shingle Jaccard similarity >= 0.85, keeping the smallest id."""
    minhash = MinHash(shingle_words=3, similarity=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), minhash)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts for each known pattern."""
    docs = _read_documents(spark, data_dir)
    scanner = SecretScanner(spark, RandomnessModel.train(labelled_samples(docs)))

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("found", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("found", lambda span: span["kind"] != RANDOM)
    return docs.select("doc_id", scanner.spans("text").alias("found")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product."""
    embeddings = Tables(spark, data_dir).as_written("embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = Tables(spark, data_dir).as_written("labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = ToxicityModel.train(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences using best-fit bin packing."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_file)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences, including the first, of repeated passages of at least 200 bytes."""
    cleaned = drop_repeated_passages(
        _read_documents(spark, data_dir), window=200, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the sequence placement of each chunk of `docs`, with a checksum instead of tokens."""
    rule = PackingRule(tokens=4096)
    tokenizer_path = tokenizer_file or get_tokenizer_path("word_bpe_49k.json")
    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id=1, max_tokens=rule.tokens)
    return pack(chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), rule)


def get_tokenizer_path(name: str) -> Path:
    """Resolve a vocabulary file name against the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder with {name}, or name a tokenizer file"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).as_written("documents")
