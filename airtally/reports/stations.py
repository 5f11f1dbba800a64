"""Station similarity reports: playlist overlap and simulcast detection."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.operators.overlap_groups import overlap_groups
from airtally.operators.similar_sets import find_similar_sets
from airtally.records import EVENT_KEY, RADIO_SONG_KEY, SONG_KEY


def find_similar_playlists(events: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Find station pairs whose playlists have a Jaccard similarity of at least `threshold`."""
    playlists = events.filter(all_not_null(*RADIO_SONG_KEY)).select(
        "radio", F.struct(*SONG_KEY)
    )
    pairs = find_similar_sets(
        playlists.toDF("item", "element"), threshold, miss_rate=0.02
    )
    return pairs.toDF("radio_a", "radio_b", "shared_songs", "similarity")


def find_simulcast_networks(
    events: DataFrame,
    min_shared_airings: int = 20,
    min_overlap_ratio: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Assign each station to a network of stations that air the same songs at the same times."""
    airings = events.filter(all_not_null(*EVENT_KEY)).select(
        "radio", F.struct("aired_at", *SONG_KEY)
    )
    networks = overlap_groups(
        airings.toDF("node", "element"), min_shared_airings, min_overlap_ratio
    )
    return networks.toDF("radio", "airings", "network_label", "network_size")
