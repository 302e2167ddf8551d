"""URL filter: domain rules first, then a weighted vocabulary.

A rule names a host and the start of a path, such as ``example.org/es/``.  It
fits that host and its subdomains; of those that fit, the longest decides.  Other
URLs are judged by an Aho-Corasick automaton that finds all terms in one pass.  A
term counts, in any of its forms, where no letter or digit touches it; one strict
term rejects, and so do several different soft ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms of which one is enough to reject a URL.  Other forms of a term follow it after a space.
STRICT_TERMS = (
    "adserver adservers", "adult adults", "casino casinos", "escort escorts escorting",
    "hardcore", "hentai", "malware malwares", "phishing", "porn porns", "porno pornos", "sexcam sexcams",
    "viagra", "warez", "xxx")
#: Terms that reject a URL together: gambling, cheap offers and the like, then advertising and tracking.
SOFT_TERMS = (
    "bet bets", "betting bettings", "bonus bonuses", "cheap cheaper cheapest", "crack cracks cracked cracking",
    "dating", "deals deal", "discount discounts discounted", "download downloads downloaded downloading",
    "farm farms farming", "free freebie freebies", "jackpot jackpots", "keygen keygens", "loans loan", "pills pill",
    "poker pokers", "sex sexes", "spam spams spammed spamming spammer spammers",
    "torrent torrents", "win wins winning winnings winner winners",
    "ad ads", "advert adverts advertise advertised advertiser advertisers advertising advertisement advertisements",
    "affiliate affiliates", "analytics", "banner banners", "beacon beacons", "clickbait", "pixel pixels",
    "popunder popunders", "popup popups", "promo promos promotion promotions", "retargeting",
    "sponsor sponsors sponsored", "telemetry", "track tracks tracked tracking tracker trackers")
SOFT_LIMIT = 2

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NAMES = string.ascii_lowercase + string.digits


class UrlJudge:
    def __init__(self, rules: Mapping[str, str], strict: Sequence[str], soft: Sequence[str], soft_limit: int):
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in sorted(rules.items(), key=lambda r: -len(r[0])):
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for term, is_strict in [*((t, False) for t in soft), *((t, True) for t in strict)]:
            for form in term.split():
                self.terms.add_word(form, (form, term.split()[0], is_strict))
        self.terms.make_automaton()
        self.soft_limit, self.any_terms = soft_limit, bool(strict or soft)

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        labels = host.split(".")
        for i in range(len(labels)):
            for start, rule, verdict in self.rules.get(".".join(labels[i:]), ()):
                if path.startswith(start) and len(rule) > len(best[0] or ""):
                    best = rule, verdict
        return best

    def hits(self, url: str) -> tuple[list[str], list[str]]:
        """The different strict and soft terms in a URL."""
        found: tuple[set[str], set[str]] = set(), set()
        text = url.translate(_LOWER)
        for last, (form, term, is_strict) in self.terms.iter(text) if self.any_terms else ():
            start = last - len(form)
            if (start < 0 or text[start] not in _NAMES) and text[last + 1:last + 2] not in tuple(_NAMES):
                found[not is_strict].add(term)
        return sorted(found[0]), sorted(found[1])

    def judge(self, url: str | None) -> tuple:
        parts = _PARTS.search(url or "")
        host, path = (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")
        rule, verdict = self.rule(host, path)
        strict, soft = self.hits(url or "")
        if verdict is None:
            verdict = "block" if strict or len(soft) >= self.soft_limit else "allow"
        return host, path, rule, verdict, strict, soft


def judge_urls(pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and the terms found, a row for each page.

    ``rules`` maps a host and path start to its verdict.  A URL that is null or has no ``://`` has
    an empty host and path; an empty path fits no rule that names one.  An entry of ``strict`` or
    ``soft`` is a term and, after spaces, its other forms, which count as the same term.
    """
    names = ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    kinds = [pa.string()] * 4 + [pa.list_(pa.string())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, soft_limit)
        for batch in batches:
            if batch.num_rows:
                columns = zip(*map(judge.judge, batch["url"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds))], names)

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, "
             "strict_terms array<string>, soft_terms array<string>")
