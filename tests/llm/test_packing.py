import random
import zlib
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import Prepend

from airtally.llm import jobs
from airtally.llm.packing import (
    PackingRule,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack,
)
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    generate_text,
    collect_sorted_rows,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(jobs.get_tokenizer_path("word_bpe_49k.json"))


def expected_pieces(rows, tokenizer_file: str, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), chunk_size):
            chunk = ids[start : start + chunk_size]
            chunks.append(
                (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            )
    return sort_nulls_first(chunks)


def assert_valid_packing(packed, rule: PackingRule) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    chunks = packed.select("sequence_id", "offset", "length").toPandas()
    sequences = chunks.sort_values("offset").groupby("sequence_id")
    for _, sequence in sequences:
        lengths = sequence["length"].to_numpy()
        assert sequence["offset"].tolist() == (np.cumsum(lengths) - lengths).tolist()
        assert (
            np.array([lengths.sum(), len(lengths), lengths @ lengths]) <= rule.capacity
        ).all()
    return len(sequences)


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(
    spark, tokenizer_file
):
    rows = list(
        enumerate(
            [
                None,
                "a " * 63,
                "a " * 64,
                generate_text(1, 30_000),
                *generate_edge_case_texts(),
            ]
        )
    )
    rows += [(None, "nameless"), (1, "a " * 63)]
    chunks = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file, end_id=1, max_tokens=64
    )
    packed = pack(chunks, PackingRule(tokens=64), group_size=500)
    assert collect_sorted_rows(packed, *chunks.columns) == expected_pieces(
        rows, tokenizer_file, 64
    )
    sequences = dict(
        assemble_sequences(packed).select("sequence_id", "tokens").collect()
    )
    assert len(sequences) == assert_valid_packing(packed, PackingRule(tokens=64))
    for chunk in packed.collect():
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["tokens"], 4 * chunk["offset"]
        )
    assert (
        pack(tokenize_and_chunk(documents(spark, []), tokenizer_file, end_id=1)).count()
        == 0
    )


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("pieces, attention", [(3, 10_000), (100, 2_500), (4, 3_400)])
def test_packing_respects_capacities_and_is_near_lower_bound(
    spark, choice, pieces, attention
):
    rule = PackingRule(100, pieces, attention, weights=(1, 1, 1), choice=choice)
    lengths = np.array(random.Random(4).choices(range(1, 51), k=2000))
    rows = [(length, 1, 1) for length in lengths.tolist()]
    df = spark.createDataFrame(rows, "length int, row int, offset int")
    num_sequences = assert_valid_packing(pack(df, rule, group_size=700), rule)
    lower_bounds = (
        np.array([lengths.sum(), len(lengths), lengths @ lengths]) / rule.capacity
    )
    assert num_sequences <= 1.3 * lower_bounds.max()


def test_best_fit_uses_weights_to_choose_between_feasible_sequences():
    lengths = np.array([70, 40, 40, 10])
    assert best_fit(lengths, PackingRule(100, weights=(1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(lengths, PackingRule(100, weights=(0, 0, 1)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(lengths, PackingRule(100, attention=4000))


def test_rejects_context_dependent_tokenizer(spark, tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.normalizer = Prepend("start ")
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="neighbouring"):
        tokenize_and_chunk(documents(spark, []), tmp_path / "prefixing.json", end_id=1)


def test_job_produces_near_optimal_packing(
    spark, sample_dir, sample_texts, tokenizer_file
):
    packed = jobs.packed_sequences(spark, sample_dir)
    expected = expected_pieces(sample_texts.items(), tokenizer_file, 4096)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == [
        (*chunk, zlib.crc32(tokens)) for *chunk, tokens in expected
    ]
    min_sequences = ceil(sum(chunk[3] for chunk in expected) / 4096)
    assert assert_valid_packing(packed, PackingRule()) <= min_sequences + 1
