"""Verdicts on page addresses by pattern rules that are looked up by a literal word each needs."""

from __future__ import annotations

import json
import re
import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """A regular expression for ``host + path`` and whole words, in lower case, that every match holds in some case."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    is_site: bool = False


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host and all its subdomains, for paths that start as ``site`` does."""
    host, slash, path = site.partition("/")
    whole = re.findall(WORD, host) + re.findall(f"{WORD}(?=[^0-9A-Za-z])", path)
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host + slash + path)}", tuple(w.lower() for w in whole), True)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for a word that stands by itself anywhere in the host or path, in capitals or not."""
    whole = re.findall(f"(?<![0-9A-Za-z]){WORD}(?![0-9A-Za-z])", word)
    return Rule(word, verdict, f"(?i)(^|[^0-9A-Za-z]){re.escape(word)}([^0-9A-Za-z]|$)", tuple(w.lower() for w in whole))


def rules_of(table: DataFrame) -> list[Rule]:
    """The rules in a table with ``kind`` (site or word), ``text`` and ``verdict``, such as one read from a file.

    The list becomes a constant in the plan, so it has to fit on the driver.
    """
    makers = {"site": site_rule, "word": word_rule}
    return [makers[r["kind"]](r["text"], r["verdict"]) for r in table.select("kind", "text", "verdict").distinct().collect()]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(address: Column) -> Column:
    """An address's words in lower case, and the empty word, under which rules without a word are filed."""
    lower = F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.array_append(F.regexp_extract_all(lower, F.lit(f"({WORD})"), 1), F.lit("")))


def _index(rules: list[Rule], seen: dict[str, int]) -> tuple[Column, int]:
    """Rules in hash buckets by their rarest word, as one constant."""
    size = 2 * len(rules) + 1
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (seen.get(w, 0), w), default="")
        buckets[zlib.crc32(word.encode()) % size].append(
            {"word": word, "pattern": rule.pattern, "rank": len(rule.name) if rule.is_site else -1,
             "name": rule.name, "verdict": rule.verdict})
    kind = "array<array<struct<word:string,pattern:string,rank:int,name:string,verdict:string>>>"
    return F.from_json(F.lit(json.dumps(buckets)), kind), size


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    A first pass counts in how many addresses each of the rules' words occurs, and every rule is
    filed under its rarest.  An address then fetches the rules filed under its own words, and only
    those run their expressions.  Rules that need no ASCII word run on every address.  Words are looked up in lower
    case; a site rule's path must still fit in its own case.  The longest fitting site rule decides and is named in ``rule``.
    Without one ``rule`` is null, and a fitting word rule decides, else ``otherwise``.  The rule
    list is a constant in the plan, so pages are judged where they are read, with no join.

    A null ``url``, or one without ``://``, has an empty host and path and gets ``otherwise``.
    Repeated rows are judged each.  The four columns replace input columns of the same names.
    """
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    known = sorted({w for r in rules for w in r.words})
    counts = (pages.select(F.explode(_words(address)).alias("word"))
              .where(F.col("word").isin(known)).groupBy("word").count())
    index, size = _index(rules, {r["word"]: r["count"] for r in counts.collect()})

    filed = F.flatten(F.transform(_words(F.col("_address")), lambda w: F.filter(
        F.element_at(index, (F.crc32(w) % size + 1).cast("int")), lambda r: r["word"] == w)))
    fits = F.filter(filed, lambda r: F.rlike(F.col("_address"), r["pattern"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["rank"], r["name"], r["verdict"])))
    return (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .withColumn("_address", F.concat("host", "path")).withColumn("_best", best)
            .withColumns({"rule": F.when(F.col("_best.rank") >= 0, F.col("_best.name")),
                          "verdict": F.coalesce("_best.verdict", F.lit(otherwise))})
            .drop("_address", "_best"))
