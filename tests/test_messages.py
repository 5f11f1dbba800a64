"""Test the JSON codec against Python's parser. All payloads, valid or malformed, are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.operators import messages
from airtally.operators.offsets import build_starting_offsets
from airtally.records import (
    DOUBLE,
    LONG,
    MESSAGE,
    PLAY_COUNT,
    STORED_OFFSET,
    TEXT,
    build_schema,
)
from tests.awkward import MALFORMED_VALUES
from tests.builders import (
    make_df,
    message,
    collect_sorted_rows,
    stored_count,
    stored_offset,
)

COMPACT_PAYLOAD = b'{"radio":"r","artist":"a,:}","title":"\xc3\xa9","count":-120}'


def parse_strictly(value: bytes | None) -> tuple | str:
    """Return the fields of a count message, or the rejection reason if it is invalid."""
    if value is None or not value.strip(b" \t\r\n"):
        return "empty"
    try:
        body = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(body, dict):
        return "not_object"
    fields = tuple(body.get(name) for name in ("radio", "artist", "title", "count"))
    if None in fields:
        return "missing_field"
    return (
        fields
        if type(fields[3]) is int and -(2**63) <= fields[3] < 2**63
        else "bad_count"
    )


def generate_mutations(value: bytes, num_mutations: int) -> list[bytes]:
    rng = random.Random(3)
    tokens = [
        b"",
        b"NaN",
        b"9" * 16,
        b"9" * 17,
        *(bytes([c]) for c in b'{}[]",:\\ 0-.e\n\x00\xff'),
    ]
    positions = (rng.randrange(len(value) + 1) for _ in range(num_mutations))
    return [
        value[:pos] + rng.choice(tokens) + value[pos + rng.randint(0, 2) :]
        for pos in positions
    ]


def test_decoded_and_rejected_messages_match_strict_parser(spark):
    values = (
        MALFORMED_VALUES
        + generate_mutations(COMPACT_PAYLOAD, 4000)
        + generate_mutations(b" " + COMPACT_PAYLOAD, 2000)
    )
    log = make_df(
        spark, MESSAGE, [message(offset, value) for offset, value in enumerate(values)]
    )
    valid = collect_sorted_rows(
        messages.parse_count_messages(log), "msg_offset", *PLAY_COUNT.names
    )
    rejected = collect_sorted_rows(
        messages.get_rejected_messages(messages.decode(log)), "msg_offset", "reason"
    )
    results_by_offset = {offset: tuple(fields) for offset, *fields in valid} | dict(
        rejected
    )
    assert len(valid) + len(rejected) == len(values)
    for offset, value in enumerate(values):
        assert results_by_offset[offset] == parse_strictly(value), value


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            stored_count,
            st.integers(-(2**63), 2**63 - 1),
            st.text(),
            st.text(),
            st.text(),
        ),
        min_size=10,
    )
)
def test_encode_decode_round_trip(spark, rows):
    counts = make_df(spark, PLAY_COUNT, rows)
    decoded = messages.parse_count_messages(messages.encode_counts(counts))
    assert collect_sorted_rows(decoded, *PLAY_COUNT.names) == collect_sorted_rows(
        counts
    )


def test_encoding_matches_expected_bytes(spark):
    counts = make_df(
        spark, PLAY_COUNT, [stored_count(38, None, "a/b", 'We’re "\x1f"\n')]
    )
    assert collect_sorted_rows(messages.encode_counts(counts, keyed=False)) == [
        (None, r'{"artist":"a/b","title":"We’re \"\u001F\"\n","count":38}'.encode())
    ]


def test_message_keys_distinguish_null_from_empty_string(spark):
    keys = [(None, "a", ""), ("", "a", None), ("", "a", ""), ("", "", "a")]
    counts = make_df(
        spark, PLAY_COUNT, [stored_count(n, *key) for key in keys for n in (1, 2)]
    )
    assert messages.encode_counts(counts).select("msg_key").distinct().count() == len(
        keys
    )


def test_decodes_payloads_with_custom_schema(spark):
    values = [b'{"name":"x","level":0.5}', b'{"name":"y"}']
    log = make_df(spark, MESSAGE, [message(0, value) for value in values])
    decoded = messages.decode(log, build_schema(name=TEXT, level=DOUBLE))
    assert collect_sorted_rows(messages.flatten(messages.filter_valid(decoded))) == [
        ("x", 0.5)
    ]


def test_decoding_ignores_whitespace_between_tokens(spark):
    bodies = [
        {"first": number, "name": name, "last": -number}
        for number in (0, 7, 10**18 - 1, 10**18, 2**63 - 1)
        for name in ("", " a ", ":,}", "é😀", 'a"b', "a\\", "a\nb")
    ]
    for separators in ((",", ":"), (", ", ": ")):
        texts = [
            json.dumps(body, separators=separators, ensure_ascii=False)
            for body in bodies
        ]
        log = make_df(
            spark, MESSAGE, [message(n, text.encode()) for n, text in enumerate(texts)]
        )
        decoded = messages.decode(log, build_schema(first=LONG, name=TEXT, last=LONG))
        assert decoded.columns == [*log.columns, "payload"]
        assert [
            row["payload"].asDict() for row in decoded.sort("msg_offset").collect()
        ] == bodies


def test_starting_offsets_list_every_partition_in_numeric_order(spark):
    stored_offsets = make_df(
        spark, STORED_OFFSET, [stored_offset(9, 10), stored_offset(171, 0)]
    )
    log = make_df(
        spark, MESSAGE, [message(0, None, partition=2), message(0, None, topic="new")]
    )
    assert collect_sorted_rows(build_starting_offsets(stored_offsets, log)) == [
        ("new", 1, "earliest", "earliest"),
        (
            "test",
            3,
            '{"test":{"0":171,"2":-2,"10":9}}',
            '{"test":{"0":172,"2":-2,"10":10}}',
        ),
    ]
