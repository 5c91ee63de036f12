import pytest
from pyspark.errors import PySparkException

from tabmine.llm.bloom_cascade import build_cascade, contains
from tabmine.llm.queries import URL_RULES
from tabmine.llm.url_rules import apply_url_rules
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_df_from_rows

RULE_SCHEMA = "host string, path string, verdict string"
# All URLs are synthetic test data.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://M.Example.COM/en/1?a=/b#c": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/x": (
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://É.net/fr/\né": ("É.net", "/fr/\né", "net/fr/", "block"),
    "http://a.org?next=http://b.net/es/": ("a.org", "", None, "allow"),
    "://"
    + "a." * 20_000
    + "net/es/": ("a." * 20_000 + "net", "/es/", "net/es/", "block"),
}


def create_urls_df(spark, urls):
    return create_df_from_rows(spark, "url string", *zip(urls))


def collect_verdicts(verdicts_df):
    return {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    }


def test_edge_case_and_duplicate_urls_match_longest_rule_without_join(spark):
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [*CASES, *CASES]), "host", "rule", "u", "n", "p"
    )
    verdicts_df = apply_url_rules(
        urls_df, create_df_from_rows(spark, RULE_SCHEMA, *URL_RULES)
    )
    assert collect_verdicts(verdicts_df) == CASES
    assert verdicts_df.count() == 2 * len(CASES)
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert_conflicting_columns_preserved(verdicts_df)


def test_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        ("org", "/ab", "block"),
        ("X.org", "/", "allow"),
        ("y.org", None, "allow"),
        ("y.org", "", "block"),
    ]
    urls_df = create_urls_df(spark, ["h://x.org/ab", "h://y.org", "h://z.org/"])
    actual = collect_verdicts(
        apply_url_rules(
            urls_df, create_df_from_rows(spark, RULE_SCHEMA, *rules), default="block"
        )
    )
    assert [case[2:] for case in actual.values()] == [
        ("x.org/", "allow"),
        ("y.org", "block"),
        (None, "block"),
    ]


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000).selectExpr("concat('key', id % 30000) AS key")
    cascade = build_cascade(
        universe_df.filter("key LIKE '%7'"), universe_df, first_error_rate=0.25
    )
    keys = [f"key{i}".encode() for i in range(30_000)]
    assert len(cascade) > 3 and contains(cascade[:1], keys).sum() > 6_000
    assert contains(cascade, keys).tolist() == [key.endswith(b"7") for key in keys]


def test_cascade_exceeding_broadcast_limit_raises(spark, at_scale):
    keys_df = create_df_from_rows(spark, "key string", ("a",))
    with pytest.raises(ValueError, match="broadcastBytes"):
        build_cascade(keys_df, keys_df)


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("org", "x", "block"), ("org", "/", None)]
)
def test_invalid_rule_raises(spark, rule):
    with pytest.raises(PySparkException, match="Invalid URL rule"):
        apply_url_rules(
            create_urls_df(spark, ["h://a.org/"]),
            create_df_from_rows(spark, RULE_SCHEMA, rule),
        )


def test_handles_empty_urls_and_empty_rules(spark):
    assert (
        collect_verdicts(
            apply_url_rules(
                create_urls_df(spark, []),
                create_df_from_rows(spark, RULE_SCHEMA, *URL_RULES),
            )
        )
        == {}
    )
    unmatched_df = apply_url_rules(
        create_urls_df(spark, ["h://a.org/"]), create_df_from_rows(spark, RULE_SCHEMA)
    )
    assert collect_verdicts(unmatched_df) == {
        "h://a.org/": ("a.org", "/", None, "allow")
    }
