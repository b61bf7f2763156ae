"""Allow and block web pages by their URL.

Two layers decide.  Prefix rules name a host and a path prefix and hold for the
host and its subdomains; the longest fitting rule wins.  URLs that no rule fits
are judged by a weighted vocabulary: an Aho-Corasick automaton finds its terms in
all of the URL after the scheme, percent escapes decoded.  A term counts only between
boundaries (anything but a letter or digit), and a URL is blocked by one strict term,
by one site term in its host or by several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each term stands for its regular plural too.  These mark a page on their own.
STRICT_TERMS = (
    # adult
    "porn", "porno", "pornstar", "pornography", "xxx", "x-rated", "xrated", "nsfw", "hentai", "milf", "camgirl",
    "camboy", "nudes", "escort", "sexcam", "livesex", "sexshop", "blowjob", "handjob", "gangbang", "creampie",
    "cumshot", "bukkake", "upskirt", "xvideo", "adult-only", "adults-only",
    # advertising and tracking
    "adserver", "adtracker", "adclick", "popunder", "clicktracker", "doubleclick", "adsense",
    # fraud and piracy
    "spam", "spamfarm", "spammer", "malware", "spyware", "adware", "phishing", "warez", "keygen",
    # medicines sold by spam
    "viagra", "cialis", "levitra",
)
# Terms that mark a site by its host and count as soft ones elsewhere (``adults=2`` is a booking).
SITE_TERMS = ("adult", "sexy", "nude", "erotic", "erotica")
# Terms that are common on unwanted pages and also occur on good ones.
SOFT_TERMS = (
    # adult
    "sex", "naked", "hot", "girls", "babes", "horny", "dating", "hookup", "webcam", "lingerie", "uncensored",
    # gambling
    "casino", "poker", "slots", "betting", "bet", "bookmaker", "sportsbook", "gambling", "jackpot", "lottery",
    "lotteries", "roulette", "blackjack", "bingo", "wager",
    # advertising and tracking
    "ad", "advert", "advertising", "banner", "popup", "track", "tracker", "tracking", "click", "affiliate", "sponsored",
    # offers
    "bonus", "free", "cheap", "loan", "payday", "pills", "pharmacy", "pharmacies", "crack", "torrent", "download",
    "replica", "win", "winner", "prize", "giveaway", "followers",
)
SOFT_LIMIT = 2


class Rule(NamedTuple):
    """``site`` is a host and a path prefix, such as ``example.org/es/``."""

    site: str
    verdict: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, found, 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(url, found, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of site and verdict, or null."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.site), r.site))
    ]
    none = F.lit(None).cast("struct<site:string,verdict:string>")
    return F.coalesce(*fitting, none)


def distinct_terms(automaton: ahocorasick.Automaton, text: str, host_length: int) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``text`` between boundaries.

    ``text`` begins with the host, where site terms are strict; elsewhere they are soft.
    """
    strict, soft = set(), set()
    for last, (term, weight, length) in automaton.iter(text):
        first = last - length
        if (first < 0 or not text[first].isalnum()) and not text[last + 1 : last + 2].isalnum():
            (strict if weight == "strict" or weight == "site" and last < host_length else soft).add(term)
    return len(strict), len(soft - strict)


def term_counts(strict: Sequence[str], site: Sequence[str], soft: Sequence[str]):
    """Function of the columns host and rest of the URL giving the counts of ``distinct_terms``."""

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for weight, terms in (("soft", soft), ("site", site), ("strict", strict)):
            for term in terms:
                for form in (term, term + ("es" if term.endswith(("s", "x", "ch", "sh")) else "s")):
                    automaton.add_word(form, (term, weight, len(form)))
        automaton.make_automaton()
        for hosts, rests in batches:
            found = [distinct_terms(automaton, h + unquote(r).lower(), len(h)) for h, r in zip(hosts, rests)]
            yield pd.DataFrame(found, columns=["strict", "soft"], dtype="int32")

    return count


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    url: str = "url",
    key: str = "page_id",
    site: Sequence[str] = SITE_TERMS,
) -> DataFrame:
    """One row per page: key, host, path, rule, verdict, strict_terms, soft_terms.

    ``verdict`` is ``allow`` or ``block``.  A null or malformed URL has an empty
    host and path, fits no rule, holds no term and is allowed.  Repeated rows give
    repeated results; other columns of ``pages`` are ignored.  Only the key and the
    URL are read, and nothing is shuffled.
    """
    host, path = url_parts(F.col(url))
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*(.*)", 1)
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"), rest.alias("rest"))
    judged = parts.select(
        "*",
        fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        term_counts(tuple(strict), tuple(site), tuple(soft))(F.lower("host"), F.col("rest")).alias("terms"),
    )
    unwanted = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit)
    return judged.select(
        key,
        "host",
        "path",
        F.col("fit.site").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
    )
