"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from gridtide.llm.queries import SITE_RULES
from gridtide.llm.url_filter import SiteRule, UrlVocabulary, with_url_verdict
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns


def url_documents(spark, urls):
    return documents(spark, urls).withColumnRenamed("text", "url")


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("http://CASINO24.test/casino", (2, 0, 0.0, ["casino"], True)),
        ("http://a.test/%63asino", (1, 0, 0.0, ["casino"], True)),
        ("http://a.test/free_spins", (1, 1, 0.3, ["free", "free spins"], True)),
        ("http://sussex.test/specialist/alphabets", (0, 0, 0.0, [], False)),
        ("http://pills.test/pills/pills", (0, 3, 0.8, ["pills"], False)),
        ("http://cheap-pills.test/", (0, 2, 1.2, ["cheap", "pills"], True)),
        ("http://farm.test/free", (0, 2, 0.5, ["farm", "free"], False)),
        ("", (0, 0, 0.0, [], False)),
    ],
)
def test_rejects_url_with_one_strict_term_or_enough_distinct_soft_terms(url, expected):
    assert UrlVocabulary().judge(url) == expected


def test_empty_vocabulary_raises_value_error():
    with pytest.raises(ValueError, match="at least one term"):
        UrlVocabulary(strict=[], soft={})


def test_longest_matching_rule_overrides_vocabulary(spark):
    cases = {
        "https://Casino.EXAMPLE.net/en/1?x#y": (
            "casino.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?a=/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "x://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "example.net/casino": ("", "", None, "block"),
        "http://a.test/?" + "x" * 200_000 + "-porn": ("a.test", "/", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = with_url_verdict(url_documents(spark, list(cases)), SITE_RULES)
    assert collect_by_doc_id(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_handles_rule_ties_duplicates_column_conflicts_and_empty_tables(spark):
    rules = [SiteRule("block", "a.test", "/"), SiteRule("allow", "test", "/bc")]
    urls_df = with_conflicting_columns(
        url_documents(spark, ["http://a.test/bcd"]), "Rejected", "host", "verdict"
    )
    result_df = with_url_verdict(urls_df.union(urls_df), rules)
    assert (
        collect_by_doc_id(result_df, "verdict", "rejected", "host", "`a.b c`")
        == [("block", False, "a.test", "mine")] * 2
    )
    assert with_url_verdict(url_documents(spark, [])).collect() == []
