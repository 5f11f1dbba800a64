"""Column expressions for normalizing names, parsing artist credits and tokenizing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalize_spelling(text: Column | str) -> Column:
    """Lowercase and trim the text and collapse whitespace. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n\xA0]+", " ")))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words of Unicode letters and digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def credited_names(
    lead_artist: Column | str = "artist", credits: Column | str = "all_artists"
) -> Column:
    """Return the distinct names from the lead artist (never split) and comma-separated credits."""
    credit_names = F.split(F.coalesce(credits, F.lit("")), ",")
    names = F.transform(
        F.concat(F.array(lead_artist), credit_names), lambda name: F.trim(name)
    )
    return F.array_distinct(F.filter(names, lambda name: name != ""))
