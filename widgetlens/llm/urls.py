"""Which web pages to leave out of a corpus, judged by their addresses alone.

A vocabulary gives weights to terms: strict terms are enough to reject an address, soft ones
only if several different ones occur. An Aho-Corasick automaton finds all terms in one pass.
Rules for single hosts and paths, such as a publisher's own sections, come before it.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that reject an address wherever they stand alone; with a star also as part of a longer word on that side.
STRICT = ("*casino*", "*porn*", "*viagra*", "*cialis*", "*xvideo*", "*hentai*", "*poker*", "xxx", "sex", "nude", "nudes", "escort",
          "escorts", "milf", "gambling", "sportsbook", "jackpot", "payday", "warez", "keygen", "torrent", "torrents", "malware",
          "phishing")
# Terms that are common on such sites, but on others too.
SOFT = ("ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cams", "cheap", "click", "clicks", "crack", "cracked", "dating",
        "deal", "deals", "diet", "discount", "free", "girls", "hot", "loan", "loans", "lottery", "meds", "pharmacy", "pill", "pills",
        "popup", "prize", "promo", "replica", "slots", "spam", "track", "tracker", "tracking", "traffic", "wager", "win", "winner")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that begin with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


def automaton(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, enough: int = 2) -> ahocorasick.Automaton:
    """An automaton of terms; a strict term weighs ``enough``, a soft one 1."""
    found = ahocorasick.Automaton()
    for weight, terms in ((enough, strict), (1, soft)):
        for term in terms:
            word = term.strip("*")
            found.add_word(word, (word, weight, term.startswith("*"), term.endswith("*")))
    found.make_automaton()
    return found


def hits(address: str, terms: ahocorasick.Automaton) -> list[tuple[str, int]]:
    """Each occurrence of a term, with its weight; letters beside it rule it out, unless it has a star there."""
    text = unquote(address).lower()
    found = []
    for last, (word, weight, open_left, open_right) in terms.iter(text):
        first = last + 1 - len(word)
        if (open_left or not text[first - 1 : first].isalpha()) and (open_right or not text[last + 1 : last + 2].isalpha()):
            found.append((word, weight))
    return found


def _ruling(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for a host or one of the domains above it."""
    fits, domain = [], host
    while domain:
        fits += [r for r in rules.get(domain, ()) if path.startswith(r.path)]
        domain = domain.partition(".")[2]
    return max(fits, key=lambda r: len(r.host) + len(r.path), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule], strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
               enough: int = 2) -> DataFrame:
    """Allow or block each page by its url: page_id, host, path, rule, verdict, n_strict, n_soft, terms.

    The longest rule that fits decides (of equally long ones the one for the longer host);
    without one, an address is blocked if it has a strict term or ``enough`` different soft ones.
    n_strict counts occurrences of strict terms, n_soft different soft terms, and ``terms``
    lists all that were found, sorted. They are looked for in all that follows ``://``.

    A null url, or one without ``://``, has an empty host and path and is allowed. Returns
    one row for each input row; other columns are not read. Rules and terms are sent to every
    task, so they must fit in its memory.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(batches):
        terms = automaton(strict, soft, enough)
        for batch in batches:
            out = []
            for host, path, address in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "address"))):
                found, rule = hits(address, terms), _ruling(host, path, by_host)
                n_strict = sum(weight == enough for _, weight in found)
                distinct = sorted(set(found))
                n_soft = sum(weight < enough for _, weight in distinct)
                verdict = rule.verdict if rule else "block" if sum(weight for _, weight in distinct) >= enough else "allow"
                out.append((rule and rule.host + rule.path, verdict, n_strict, n_soft, [word for word, _ in distinct]))
            columns = zip(*out) if out else [[]] * 5
            kinds = pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())
            names = "rule", "verdict", "n_strict", "n_soft", "terms"
            yield pa.record_batch({"page_id": batch.column("page_id"), "host": batch.column("host"), "path": batch.column("path"),
                                   **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}})

    part = lambda pattern: F.coalesce(F.regexp_extract(F.col("url").cast("string"), pattern, 1), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.translate(part("://([^/?#]*)"), capitals, capitals.lower()).alias("host"),
                         part("://[^/?#]*([^?#]*)").alias("path"), part("(?s)://(.*)").alias("address"))
    return parts.mapInArrow(judge, """page_id long, host string, path string, rule string, verdict string,
                                      n_strict long, n_soft long, terms array<string>""")
