import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.llm import jobs
from airtally.llm.arrays import RaggedArray
from airtally.llm.bpe import BytePairCodec
from airtally.llm.token_automaton import TokenAutomaton
from airtally.llm.word_cache import WordCache
from tests.llm.corpus import documents, collect_sorted_rows, generate_edge_case_texts


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(jobs.get_tokenizer_path("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, jobs.get_tokenizer_path("byte_bpe_50k.json"))


def reference_bpe_encode(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
    return tokens


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    for _ in range(14):
        left, right = rng.choices(tokens, [1 / len(token) for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = [bytes([byte]) for byte in range(256)] + tokens[2:]
    automaton = TokenAutomaton({token: n for n, token in enumerate(vocabulary)}, merges)
    for word in (
        bytes(letters) for size in range(9) for letters in product(b"ab", repeat=size)
    ):
        assert [vocabulary[n] for n in automaton.encode(word)] == reference_bpe_encode(
            word, merges
        )


def test_edge_case_encoding_matches_reference_tokenizer_and_round_trips(
    spark, codec, library
):
    texts = [None, *generate_edge_case_texts(), "a" * 300_000, " " * 5_001 + "x"]
    docs = documents(spark, [*enumerate(texts), (1, texts[1]), (None, texts[1])])
    result = docs.withColumn("ids", codec.encode("text")).withColumn(
        "back", codec.decode("ids")
    )
    rows = result.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["back"] == (row["text"] or "")
    assert result.limit(0).count() == 0


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(1)
    id_lists = [[rng.randrange(400) for _ in range(20)] for _ in range(50)]
    id_lists += [[], [50256, 70000, 5]]
    df = spark.createDataFrame(zip([*id_lists, None, [None, -1, 5]]), "ids array<int>")
    texts = [row[0] for row in df.select(codec.decode(F.col("ids"))).collect()]
    assert texts == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "&",
    ]


def test_job_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = collect_sorted_rows(jobs.bpe_round_trip(spark, sample_dir))
    assert result == [
        build_expected_row(*item) for item in sorted(sample_texts.items())
    ]


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(spark, jobs.get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton({}, [(b"ab", b"c"), (b"a", b"b")])


def test_full_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = []

    def encode_words(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordCache(encode_words, capacity=6)
    for i in [*range(20), 10]:
        text = f"first often often rare{i} often"
        assert (
            bytes(cache.encode(RaggedArray.from_arrow(pa.array([text])))[0].tolist())
            == text.encode()
        )
    assert (cache_misses.count(" often"), cache_misses.count(" rare10")) == (1, 2)
