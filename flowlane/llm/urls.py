"""Judge page addresses by host rules and a weighted vocabulary of words in the address.

An address is refused for one strict term or for several distinct soft terms.
Terms are found in one pass per address with an Aho-Corasick automaton and
count only when no letter or digit touches them, so ``win`` is not found in
``window``.  Host rules come first: the longest rule that fits decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowlane.llm.arrow import with_columns
from flowlane.sources.tables import read_table

STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "spam", "viagra", "xxx")
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "deal", "free", "hot", "jackpot", "keygen",
    "loan", "pills", "poker", "promo", "sexy", "slots", "torrent", "track", "warez", "win", "winner",
)


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for ``host``, its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


class AddressJudge:
    """Judges one address at a time; built once per task."""

    def __init__(self, rules, strict, soft, soft_limit: int) -> None:
        import ahocorasick

        self.soft_limit = soft_limit
        self.rules: dict[str, list[HostRule]] = {}
        for rule in sorted(rules, key=lambda r: (len(r.path), r.path), reverse=True):
            self.rules.setdefault(rule.host, []).append(rule)
        self.terms = ahocorasick.Automaton()
        for words, is_strict in ((soft, False), (strict, True)):
            for word in words:
                self.terms.add_word(word, (word, is_strict))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> HostRule | None:
        """The longest rule that fits; of equally long ones, the one with the longer host."""
        best, name = None, host
        while name:
            fits = next((r for r in self.rules.get(name, ()) if path.startswith(r.path)), None)
            if fits and (best is None or len(str(fits)) > len(str(best))):
                best = fits
            name = name.partition(".")[2]
        return best

    def words(self, url: str | None) -> tuple[set[str], set[str]]:
        """Distinct strict and soft terms that stand alone in the address."""
        found: tuple[set[str], set[str]] = (set(), set())
        url = (url or "").translate(_LOWER)
        for last, (word, is_strict) in self.terms.iter(url) if len(self.terms) else ():
            first = last + 1 - len(word)
            if not (first and url[first - 1].isalnum()) and not url[last + 1: last + 2].isalnum():
                found[not is_strict].add(word)
        return found

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, list[str], list[str]]:
        host, path = split_address(url)
        rule = self.rule(host, path)
        strict, soft = self.words(url)
        refused = bool(strict) or len(soft) >= self.soft_limit
        verdict = rule.verdict if rule else "block" if refused else "allow"
        return host, path, rule and str(rule), verdict, sorted(strict), sorted(soft)


def judge_addresses(
    pages: DataFrame, url: str = "url", rules=HOST_RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_limit: int = 2
) -> DataFrame:
    """Add host, path, rule, verdict, strict_terms and soft_terms to every row.

    A null or empty address has an empty host and path, fits no rule and is
    allowed.  Repeated rows are judged alike; columns with these names are
    replaced, all others kept.
    """
    judges: list[AddressJudge] = []

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not judges:
            judges.append(AddressJudge(rules, strict, soft, soft_limit))
        found = [judges[0].judge(u) for u in batch[url].to_pylist()]
        columns = list(zip(*found)) or [()] * 6
        return [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.list_(pa.string())] * 2)]

    columns = "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"
    return with_columns(pages, columns, run)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page's address."""
    return judge_addresses(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
