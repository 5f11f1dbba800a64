"""Apply URL allowlist and blocklist rules without joining or shuffling the pages.

Each URL is expanded into candidate rule keys: a host suffix followed by a path prefix. The keys of
all pages form the universe of a Bloom filter cascade, which tests exactly whether a key is a rule.
A second cascade, built over the rules, identifies the block rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.bloom_cascade import build_cascade
from airtally.llm.documents import lower_ascii, null_to_empty
from airtally.llm.scratch import save

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    rules_per_pass: int = 5_000_000,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and the `verdict` to every page.

    `rules` contains a `rule`, such as `example.org/es/` or `example.org`, and a `verdict` of
    `allow` or `block`. A rule matches its host and all subdomains (case-insensitively) if its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host. A rule listed with both verdicts blocks. Null rules are ignored.

    Unmatched pages get a null `rule` and the `default` verdict. A URL that is null or has no `://`
    gets an empty host and path. Duplicate pages get the same result, either input may be empty,
    and existing columns with the same names as the four output columns are overwritten.

    The cascades are sent to every task. To bound their size, lists of more than `rules_per_pass`
    rules are applied in multiple passes over the pages, with the same result.
    """
    url = null_to_empty(url_col)
    annotated = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "rule": F.lit(None),
        }
    )
    parsed_rules = _parse_rules(rules)
    num_passes = parsed_rules.count() // rules_per_pass + 1
    for pass_index in range(num_passes):
        rule_batch = parsed_rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        annotated = save(annotated) if pass_index else annotated
        annotated = annotated.withColumn(
            "rule", F.greatest("rule", _best_matching_rule(annotated, rule_batch))
        )
    is_blocked = F.col("rule.blocks")
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    return annotated.withColumns({"rule": F.col("rule.key"), "verdict": verdict})


def _best_matching_rule(pages: DataFrame, parsed_rules: DataFrame) -> Column:
    """Return the highest-precedence matching rule as a struct with its `key` and `blocks` flag."""
    candidate_keys = _candidate_rule_keys(parsed_rules)
    rule_cascade = build_cascade(
        parsed_rules, pages.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(
        parsed_rules.filter(F.col("verdict") == "block"), parsed_rules
    )

    def to_precedence_struct(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            block_cascade.contains(key).alias("blocks"),
        )

    return F.array_max(
        F.transform(
            F.filter(candidate_keys, rule_cascade.contains), to_precedence_struct
        )
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    host = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(host) + 1)
    return rules.filter(F.col("rule").isNotNull()).select(
        F.concat(lower_ascii(host), path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _candidate_rule_keys(parsed_rules: DataFrame) -> Column:
    """Build a page's lookup keys, one per distinct (host label count, path length) in the rules."""
    shapes_json = parsed_rules.agg(
        F.to_json(F.collect_set(F.array("labels", "path_length")))
    ).first()[0]

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.left("path", shape[1]))

    return F.transform(F.from_json(F.lit(shapes_json), "array<array<int>>"), build_key)
