"""Filter URLs by weighted keyword matching, with site rules that override the result."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import map_column
from gridtide.llm.documents import text_or_empty, with_fields

# A single match on any of these terms flags an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirls", "sex cam", "live sex"),
    *("casino", "casinos", "sportsbook", "free spins"),
    *("viagra", "cialis", "no prescription"),
    *("warez", "keygen"),
)
# Terms that also appear on benign sites, weighted by how strongly they indicate those categories or spam.
SOFT_TERMS = {
    **{
        "adult": 0.8,
        "escort": 0.8,
        "nude": 0.8,
        "sex": 0.8,
        "webcam": 0.5,
        "dating": 0.5,
        "girls": 0.4,
        "hot": 0.3,
    },
    **{
        "bet": 0.7,
        "bets": 0.8,
        "betting": 0.8,
        "jackpot": 0.8,
        "poker": 0.7,
        "slots": 0.7,
        "bonus": 0.4,
        "win": 0.4,
    },
    **{"pills": 0.8, "steroids": 0.8, "pharmacy": 0.6},
    **{
        "payday": 0.7,
        "loans": 0.5,
        "replica": 0.7,
        "crack": 0.6,
        "torrent": 0.7,
        "cheap": 0.4,
        "free": 0.3,
    },
    **{
        "spam": 0.8,
        "backlinks": 0.8,
        "ads": 0.6,
        "popup": 0.6,
        "click": 0.4,
        "track": 0.4,
        "farm": 0.2,
    },
}

_SEPARATORS = re.compile(r"[\W_]+")
_HITS_SCHEMA = "strict_hits bigint, soft_hits bigint, soft_weight double, matched_terms array<string>, rejected boolean"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class UrlVocabulary:
    """Keyword matcher that scores URLs against strict and weighted soft terms.

    A URL is rejected if it contains a strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.

    URLs are percent-decoded and lowercased, and any punctuation may separate the words of a term. A match must not
    be adjacent to a letter: ``sex`` matches in ``sex24`` but not in ``sussex``.
    """

    def __init__(
        self,
        strict: Iterable[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_soft_weight: float = 1.0,
    ):
        self.strict = {self._spelling(term) for term in strict}
        self.soft = {self._spelling(term): weight for term, weight in soft.items()}
        self.min_soft_terms = min_soft_terms
        self.min_soft_weight = min_soft_weight
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft.keys():
            self.automaton.add_word(term, term)
        if not self.automaton:
            raise ValueError("a URL vocabulary needs at least one term")
        self.automaton.make_automaton()

    @staticmethod
    def _spelling(text: str) -> str:
        return _SEPARATORS.sub(" ", unquote(text).lower()).strip()

    def judge(self, url: str) -> tuple[int, int, float, list[str], bool]:
        """Return strict and soft hit counts, total weight of distinct soft terms, matched terms and a rejected flag."""
        text = f" {self._spelling(url)} "
        hits = Counter(
            term
            for end, term in self.automaton.iter(text)
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        )
        strict_hits = sum(hits[term] for term in hits.keys() & self.strict)
        soft_terms = sorted(hits.keys() - self.strict)
        weight = round(sum((self.soft[term] for term in soft_terms), 0.0), 9)
        rejected = strict_hits > 0 or (
            len(soft_terms) >= self.min_soft_terms and weight >= self.min_soft_weight
        )
        return strict_hits, hits.total() - strict_hits, weight, sorted(hits), rejected

    def judge_all(self, urls: pa.Array) -> pa.StructArray:
        field_types = (
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.list_(pa.string()),
            pa.bool_(),
        )
        columns = map(pa.array, zip(*map(self.judge, urls.to_pylist())), field_types)
        return pa.StructArray.from_arrays(
            list(columns), [field.split()[0] for field in _HITS_SCHEMA.split(", ")]
        )


def _longest_matching_rule(
    rules: Iterable[SiteRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    null_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*rule_matches, null_rule)


def with_url_verdict(
    pages: DataFrame,
    rules: Iterable[SiteRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, vocabulary hits, matching ``rule`` and ``verdict`` (allow or block).

    The host is parsed after the first ``://``. If that is missing or the URL is null, host and path are empty and no
    rule matches. The vocabulary scans the full URL regardless of length and allows null or empty URLs. No shuffle
    is required.
    """
    url, url_pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    hits = map_column(
        pages.sparkSession, (vocabulary or UrlVocabulary()).judge_all, url, _HITS_SCHEMA
    )
    parsed = with_fields(pages, hits).withColumns(
        {
            "host": F.translate(
                F.regexp_extract(url, url_pattern, 1),
                string.ascii_uppercase,
                string.ascii_lowercase,
            ),
            "path": F.regexp_extract(url, url_pattern, 2),
        }
    )
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    vocabulary_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    return parsed.withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], vocabulary_verdict),
        }
    )
