"""Allow and block rules for URLs, found through their rarest literal token.

A rule is a regular expression with the tokens that any URL it fits must contain. Each rule is
filed under the token that the fewest URLs have, a URL's own tokens fetch candidate rules, and only
those rules run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickpulse.llm.rows import with_computed

TOKEN = "[^./-]+"

#: Words in host names that mark advertising, gambling and spam sites.
UNWANTED_HOST_WORDS = ("ads", "bets", "casino", "pills", "porn", "spam", "viagra")


@dataclass(frozen=True)
class Rule:
    """``pattern`` must match the start of ``host + path``; among rules that fit, the highest ``priority`` wins."""
    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    priority: int


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with its subdomains, and paths that begin with ``path``; the longest wins."""
    tokens = [*re.findall(TOKEN, host), *re.findall(TOKEN + "(?=[./-])", path)]
    return Rule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens), len(host + path))


def host_word_rule(verdict: str, word: str) -> Rule:
    """A nameless rule for hosts that have ``word`` as a label or hyphenated part; every site rule goes before it."""
    return Rule(None, verdict, rf"(?:[^/]*[.-])?{re.escape(word)}[.-]", (word,), 0)


def split_url(url):
    """Host (A-Z lower-cased) and path columns of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs contain each token of the rules; the result has one entry per rule token."""
    found = (urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", F.lit("/"), "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))
             .where(F.col("token").isin(sorted(tokens))).groupBy("token").count())
    return {r["token"]: r["count"] for r in found.collect()}


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with each URL's ``host``, ``path``, the winning ``rule`` (null if none fits) and ``verdict``.

    A null URL or one without ``://`` has an empty host and path and takes the default verdict.
    Columns that have one of these names already are replaced.
    """
    rules = list(rules)
    host, path = split_url(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    counts = token_counts(parts.select("host", "path"), {t for r in rules for t in r.tokens})
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)

    def start():
        compiled = {token: [(r, re.compile(r.pattern)) for r in rs] for token, rs in index.items()}
        always, split = compiled.pop("", []), re.compile(TOKEN).findall

        def winner(host: str, path: str) -> tuple[str | None, str]:
            best, whole = None, host + path
            candidates = [c for t in {*split(host), *split(path)} if t in compiled for c in compiled[t]]
            for rule, pattern in always + candidates:
                if (best is None or rule.priority > best.priority) and pattern.match(whole):
                    best = rule
            return (best.name, best.verdict) if best else (None, default)

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            found = list(map(winner, block.column("host").to_pylist(), block.column("path").to_pylist()))
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())]
        return compute

    return with_computed(parts, "host", "rule string, verdict string", start)
