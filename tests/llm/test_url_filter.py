import pytest
from pyspark.sql import functions as F

from airtally.llm.bloom_cascade import build_cascade
from airtally.llm.url_filter import apply_url_rules
from tests.llm.corpus import sort_nulls_first, collect_sorted_rows

# The rules and URLs are synthetic.
RULES = [
    ("org/", "allow"),
    ("Example.ORG/es/", "block"),
    ("example.org/es/ok", "allow"),
    ("bad.test", "block"),
    ("both.test/", "allow"),
    ("both.test/", "block"),
    ("test/abc", "block"),
    ("xy.test/", "allow"),
    (None, "block"),
]
LONG_HOST = "a." * 50_000 + "org"
CASES = [
    (
        "https://WWW.Example.org/es/1?q=/x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/es/okay",
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        "allow",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://É.bad.test#top", "É.bad.test", "", "bad.test", "block"),
    ("http://bad.test:80/", "bad.test:80", "/", None, "allow"),
    ("x://both.test/a://bad.test", "both.test", "/a://bad.test", "both.test/", "block"),
    ("http://xy.test/abc", "xy.test", "/abc", "xy.test/", "allow"),
    ("http://org/line\nbreak", "org", "/line\nbreak", "org/", "allow"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "org/", "allow"),
    ("bad.test/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "rule string, verdict string")


@pytest.fixture
def pages(spark):
    rows = [(case[0], 1, 2, 3) for case in CASES * 2]
    return spark.createDataFrame(rows, "url string, host int, rule int, key int")


def test_longest_matching_rule_applies_without_join_or_python_udf(pages, rules, capsys):
    result_df = apply_url_rules(pages, rules)
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_nulls_first(CASES * 2)
    assert collect_sorted_rows(result_df.select("key").distinct()) == [(3,)]
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))


def test_applying_rules_in_multiple_passes_gives_same_result(pages, rules):
    result_df = apply_url_rules(pages, rules, rules_per_pass=3)
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_nulls_first(CASES * 2)


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(pages, rules):
    result_df = apply_url_rules(pages, rules.limit(0), default="block")
    assert set(collect_sorted_rows(result_df, "rule", "verdict")) == {(None, "block")}
    assert apply_url_rules(pages.limit(0), rules).count() == 0


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(400_000).withColumn("key", F.concat(F.lit("host"), "id"))
    is_listed = F.col("id") % 20 == 0
    cascade = build_cascade(universe_df.filter(is_listed), universe_df)
    assert len(cascade.levels) >= 3
    assert cascade.size_in_bytes < 2 * 20_000
    assert universe_df.filter(cascade.contains(F.col("key")) != is_listed).count() == 0
    with pytest.raises(ValueError, match="in parts"):
        build_cascade(universe_df.filter(is_listed), universe_df, max_bytes=1000)
