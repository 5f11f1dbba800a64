"""Property-based tests that results are independent of input batching and ordering."""

from collections import Counter

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from airtally.folders import Folder
from airtally.plans.application.jobs import publish_running_play_counts
from airtally.plans.defaults import ARTIST
from airtally.plans.message_log.jobs import artist_totals_cumulative
from tests.builders import (
    DataFolder,
    simulate_crash_before_commit,
    event,
    message,
    payload,
    collect_sorted_rows,
)

# Each example runs several streaming queries, so use a small, deterministic set of examples.
few_examples = settings(
    max_examples=3, deadline=None, derandomize=True, phases=[Phase.generate]
)
file_titles_strategy = st.lists(st.sampled_from(["a", "A", "", None]), min_size=3)


@few_examples
@given(st.lists(file_titles_strategy, min_size=2, max_size=3))
def test_final_published_counts_match_batch_counts(spark, tmp_path_factory, files):
    root = tmp_path_factory.mktemp("counts")
    data = DataFolder(root / "data")
    for titles in files:
        data.land("broadcasts", [event(title=title) for title in titles])
        published = publish_running_play_counts(spark, data.path, str(root / "out"))
    expected = Counter(title for titles in files for title in titles)
    assert dict(collect_sorted_rows(published, "title", "play_count")) == expected


@few_examples
@given(st.permutations(range(12)))
def test_cumulative_totals_tolerate_reordering_duplicates_and_crashes(
    spark, tmp_path_factory, offsets
):
    root = tmp_path_factory.mktemp("totals")
    data = DataFolder(root / "data")
    out = Folder(spark, str(root / "out"))
    for batch_offsets in (offsets[:7], offsets[4:]):
        data.land(
            "topic_messages",
            [message(n, payload(-n, title=f"{n % 5}")) for n in batch_offsets],
        )
        totals = collect_sorted_rows(
            artist_totals_cumulative(spark, data.path, out.path)
        )
        simulate_crash_before_commit(out / "checkpoints/cumulative_totals")
    assert totals == [(ARTIST, -(7 + 8 + 9 + 10 + 11), 5)]
