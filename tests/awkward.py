"""A small test dataset of edge cases. All rows are synthetic, including the malformed ones."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from airtally.plans.defaults import ARTIST
from tests.builders import (
    DataFolder,
    at,
    event,
    message,
    payload,
    stored_count,
    stored_offset,
)

MICROSECOND = timedelta(microseconds=1)
MAX_LONG = 2**63 - 1

# The last two values sort differently by code point than by UTF-16 code unit.
RADIOS = [
    "alpha",
    "Alpha",
    "a/b=c %41",
    "101.5",
    "__HIVE_DEFAULT_PARTITION__",
    "r" * 300,
    " ",
    "",
]
RADIOS += [None, "\uff5e fm", "\U0001f4fb fm"]
ARTISTS = [ARTIST] * 5 + [
    ARTIST.upper(),
    f" {ARTIST}",
    ARTIST.replace(" ", "\u00a0\t"),
    "A, B",
]
ARTISTS += ["Zoé", "Zoe\u0301", "ZOÉ", "", " ", "\t", None]
TITLES = [
    "one",
    "Velvet velvet_HARBOR",
    "MAÑANA",
    "man\u0303ana",
    'it\'s "x" \\ \n\x1f\x7f',
]
TITLES += ["\U0001f3b6", "la " * 500 + "harbor", "", None]
CREDITS = [
    None,
    "",
    ",",
    f"{ARTIST}, Guest ,Guest,",
    "Guest, Friend",
    "A, B",
    " Loner ",
]

MALFORMED_VALUES = [
    None,
    b"",
    b" \t\r\n",
    b"ping",
    b"null",
    b"7",
    b"{}",
    b"\xff\xfe",
    b"[" + payload(1) + b"]",
    payload(1)[:-1],
    payload(1) + b" trailing",
    payload(1) + payload(2),
    payload(1) + b"," + payload(2),
    payload(1) + b"]}",
    payload(1) + b'],"x":[',
    payload(1) + b'],"x":[{}',
    payload(1) + b'],"complete":true} junk',
    payload(1) + b',{"_seal":"0"}]} junk',
    b'{}],"objects":[{},' + payload(1),
    payload(1).replace(b'"', b"'"),
    payload(1).replace(b"one", b"\xc3"),
    payload(1).replace(b"one", b"line\nbreak"),
    payload(1).replace(b"one", b"bad \\x escape"),
    payload(1).replace(b"title", b"Title"),
    payload(1).replace(b": 1", b": 01"),
    payload(1).replace(b": 1", b": 1e2"),
    payload("1"),
    payload(""),
    payload(1.0),
    payload(True),
    payload([1]),
    payload({"count": 1}),
    payload(None),
    payload(MAX_LONG + 1),
    payload(10**60),
    payload("1", title=None),
]
EDGE_CASE_VALUES = [
    b' {\n"count" : -0 ,\t"title":"\\u006fne","artist":"x","r\\u0061dio":"alpha"}\r\n',
    b'{"extra":{"count":"no","radio":[1,{"a":"}"}]},"":null,"s":"s",' + payload(3)[1:],
    payload(4, radio=12, title=True),
    b'{"_seal":[1],"error":2,' + payload(5, title="sealed")[1:],
    payload(MAX_LONG, artist="huge"),
    payload(MAX_LONG, artist="huge", title="two"),
    payload(-MAX_LONG, artist="huge"),
]


def write_edge_case_folder(root: Path, seed: int = 1) -> DataFolder:
    """Write each table as two files of shuffled rows, so tests cannot depend on row order."""
    rng = random.Random(seed)
    feed = _random_events(rng, 200, days=range(-1, 2)) + _boundary_feed()
    archive = _random_events(rng, 700, days=range(-24, 4)) + _patterned_archive()
    archive += _matching_archive_events(rng, feed)
    artist_events = [row for row in archive if row["artist"] == ARTIST]
    indexed_events = rng.choices(artist_events + feed[:20], k=250)
    tables = {
        "broadcasts": archive,
        "live_broadcasts": feed,
        "index_documents": [
            row | {"doc_id": f"{n:x}"} for n, row in enumerate(indexed_events)
        ],
        "topic_messages": _random_messages(rng),
        "stored_counts": _random_counts(rng),
        "mirror_counts": _random_counts(rng),
        "stored_offsets": [
            stored_offset(65_540, 0),
            stored_offset(None, 1),
            stored_offset(3, 2),
            stored_offset(2**41, 10),
            stored_offset(MAX_LONG, 11),
            stored_offset(None, 0, topic='quo"ted'),
        ],
        "saved_artist_totals": [
            {"artist": ARTIST, "play_total": 2**40},
            {"artist": "silent", "play_total": 0},
        ],
    }
    folder = DataFolder(root)
    for name, rows in tables.items():
        rng.shuffle(rows)
        folder.land(name, rows[::2])
        folder.land(name, rows[1::2])
    return folder


def _random_events(rng: random.Random, num_events: int, days: range) -> list[dict]:
    thresholds = [timedelta(minutes=minutes) for minutes in (0, 10, 48 * 60, 72 * 60)]
    delays = [
        threshold + micros * MICROSECOND
        for threshold in thresholds
        for micros in (-1, 0, 1)
    ]
    delays += [timedelta(minutes=minutes) for minutes in range(10)] * 3
    rows = []
    for _ in range(num_events):
        aired_at = at(days=rng.choice(days), minutes=2 * rng.randint(-8, 8))
        aired_at += rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
        local_time = aired_at + timedelta(minutes=rng.choice([60, 60, -330]))
        row = event(
            rng.choice([aired_at] * 20 + [None]),
            rng.choice(RADIOS[:2] * 6 + RADIOS),
            rng.choice(ARTISTS),
            rng.choice(TITLES[:1] * 6 + TITLES),
            all_artists=rng.choice(CREDITS),
            landed_at=aired_at + rng.choice(delays),
            human_date=rng.choice([int(f"{local_time:%Y%m%d}"), None]),
            air_year=rng.choice([local_time.year] * 12 + [1899, 1900, 2**31 - 1, None]),
            air_month=rng.choice([local_time.month] * 12 + [2, 13, 0]),
            air_day=rng.choice([local_time.day] * 12 + [30, -1]),
            air_hour=rng.choice([local_time.hour] * 8 + [24, -1, 7, 12, None]),
            air_minute=rng.choice([local_time.minute] * 12 + [60]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _boundary_feed() -> list[dict]:
    def make_late_event(aired_at: datetime, radio: str, delay_minutes: int = 9) -> dict:
        return event(
            aired_at, radio, landed_at=aired_at + timedelta(minutes=delay_minutes)
        )

    max_event_time = at(days=2)
    return [
        *(
            event(time, "sessions")
            for time in (at(), at(minutes=15), at(minutes=30) + MICROSECOND)
        ),
        *(event(at(hours=1, minutes=minutes), "sessions") for minutes in (0, 20)),
        make_late_event(at(hours=1, minutes=14), "sessions"),
        *(
            event(time, "silences")
            for time in (at(), at(hours=6), at(hours=12) + MICROSECOND)
        ),
        event(max_event_time - timedelta(hours=6), "just not silent"),
        event(max_event_time - timedelta(hours=6) - MICROSECOND, "just silent"),
        event(max_event_time, "front"),
        *(event(at(hours=3), artist=f"tied {n}") for n in range(7)),
        event(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), landed_at=at()),
    ]


def _patterned_archive() -> list[dict]:
    collaboration_chain = [
        event(
            at(days=-3),
            "chain",
            f"link {n}",
            all_artists=f"link {n + 1}" if n < 5 else "Friend",
        )
        for n in range(6)
    ]
    same_timestamp_events = [
        event(at(days=-3, minutes=minutes), "chain", f"link {n}")
        for minutes, num_events in ((10, 4), (15, 1), (20, 3), (25, 2))
        for n in range(num_events)
    ]
    # Relays a and b share exactly 20 airings (30% overlap); c shares only 19 with b.
    relay_ranges = {
        "relay a": range(66),
        "relay b": range(46, 140),
        "relay c": range(121, 150),
    }
    relay_events = [
        event(at(days=-9, minutes=3 * n), radio, "Relayed", f"track {n % 40}")
        for radio, time_slots in relay_ranges.items()
        for n in time_slots
    ]
    extreme_year_events = [
        event(datetime(year, 12, 28, 23, 59, 59, 999_999, UTC), landed_at=at())
        for year in (1, 1582, 1969, 9999)
    ]
    return [
        *collaboration_chain,
        *same_timestamp_events,
        *relay_events,
        *extreme_year_events,
    ]


def _matching_archive_events(rng: random.Random, feed: list[dict]) -> list[dict]:
    two_minutes = timedelta(minutes=2)
    shifts = [
        0 * MICROSECOND,
        MICROSECOND,
        two_minutes,
        -two_minutes,
        two_minutes + MICROSECOND,
        -two_minutes - MICROSECOND,
    ]
    delays = [
        timedelta(hours=1),
        timedelta(hours=72) - MICROSECOND,
        timedelta(hours=72),
    ]
    recent_events = [
        row for row in feed if row["aired_at"] and row["aired_at"].year > 1970
    ]
    rows = []
    for row in rng.choices(recent_events, k=150):
        aired_at = row["aired_at"] + rng.choice(shifts)
        rows.append(
            row | {"aired_at": aired_at, "landed_at": aired_at + rng.choice(delays)}
        )
    return rows


def _count_keys() -> list[tuple[str, str, str]]:
    return list(
        product([*RADIOS[:2], "", *RADIOS[-2:]], [ARTIST, "Zoé", ""], TITLES[::4][:2])
    )


def _random_counts(rng: random.Random) -> list[dict]:
    keys = rng.sample(_count_keys() + [("gone", "gone", f"{n}") for n in range(9)], 30)
    return [stored_count(rng.choice([None, -1, 0, 1, 1, 2, 2]), *key) for key in keys]


def _random_messages(rng: random.Random) -> list[dict]:
    values = [
        payload(rng.randint(-1, 3), *rng.choice(_count_keys())) for _ in range(200)
    ]
    values += 2 * MALFORMED_VALUES + EDGE_CASE_VALUES
    rng.shuffle(values)
    last_offsets = {
        ("test", 0): 65_500,
        ("test", 1): 65_500,
        ("test", 2): 9,
        ("test", 10): 2**40,
    }
    last_offsets |= {("Test", 0): 0}
    rows = []
    for value in values:
        topic, partition = topic_partition = rng.choices(
            list(last_offsets), weights=[8, 8, 3, 1, 1]
        )[0]
        last_offsets[topic_partition] += rng.choice([1] * 25 + [2, 3, 5, 200_000])
        key = rng.choice([None, None, b"", b"\x00", b"\xff", b"a", b"A"])
        timestamp = at(minutes=rng.randint(0, 200))
        rows.append(
            message(
                last_offsets[topic_partition], value, partition, topic, key, timestamp
            )
        )
    return rows
