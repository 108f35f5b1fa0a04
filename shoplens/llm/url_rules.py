"""Filtering of pages by their address with a list of pattern rules.

Each rule is found through one literal word of its pattern, the one that the fewest addresses
contain. An address looks up its own words, and only the rules found there run their regular
expression, so the cost hardly depends on the length of the list. The index is a hash table inside
the query, and judging an address needs no shuffle."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Words of addresses whose pages are left out of training text: gambling, pills, adult sites and spam.
UNWANTED = [
    "adult", "bets", "betting", "casino", "escort", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam",
    "viagra", "warez", "xxx",
]
_BUCKET = "array<array<struct<word: string, pattern: string, level: int, size: int, action: string, name: string>>>"


@dataclass(frozen=True)
class Rule:
    """`pattern` is searched in host and path put together, with A-Z of the host in lower case. `words`
    are runs of a-z and 0-9 that every matching address contains between other characters, letters
    of either case. Of several matching rules the highest `level` wins, then the longest `name`;
    among equals blocking wins."""

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    level: int = 0


def site_rule(site: str, action: str) -> Rule:
    """A rule for the pages of a host and all its subdomains whose path begins with the given one, such
    as `example.com/de/`. The whole domain is `example.com/`."""
    words = re.findall(r"[a-z0-9]+(?![A-Za-z0-9]|$)", _lower(site))
    return Rule(site, action, r"^(?:[^/]*\.)?" + re.escape(site), tuple(words), level=1)


def word_rule(word: str, action: str) -> Rule:
    """A rule for addresses with a word in any case; `*` stands for letters and digits."""
    pattern = re.escape(word).replace(r"\*", "[A-Za-z0-9]*")
    words = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", word)
    return Rule(word, action, rf"(?i)(?<![a-z0-9]){pattern}(?![a-z0-9])", tuple(words))


def _lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for a null and without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def address_words(address: Column) -> Column:
    """Distinct words of an address in lower case, with the empty one, under which rules without a word are."""
    lower = F.translate(address, ascii_uppercase, ascii_lowercase)
    return F.array_union(F.split(lower, "[^a-z0-9]+"), F.array(F.lit("")))


def rule_index(rules: list[Rule], counts: dict[str, int]) -> Column:
    """Hash table of the rules by the word that occurs least, as a constant. A rule without words is
    under the empty one."""
    buckets = [[] for _ in range(1 << len(rules).bit_length())]
    for rule in rules:
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")
        entry = {"word": word, "pattern": rule.pattern, "level": rule.level, "size": len(rule.name), "action": rule.action}
        buckets[crc32(word.encode()) % len(buckets)].append(entry | {"name": rule.name})
    return F.from_json(F.lit(json.dumps(buckets)), _BUCKET)


def judged_pages(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """`pages` as a struct `row` with `host`, `path` and the winning `rule` (`level`, `name`, `action`),
    null where none fits.

    Addresses without `://` and nulls have an empty host and path. The list of rules is sent to every
    task. How often its words occur is counted over all pages first; the driver receives one number
    per word of the list."""
    host, path = address_parts(F.col(url))
    words = sorted({w for rule in rules for w in rule.words})
    found = pages.select(F.explode(address_words(F.concat(host, path))).alias("word")).where(F.col("word").isin(words))
    index = rule_index(rules, {r["word"]: r["count"] for r in found.groupBy("word").count().collect()})

    def fetched(word: Column) -> Column:
        bucket = F.get(index, (F.crc32(word) % (1 << len(rules).bit_length())).cast("int"))
        return F.filter(bucket, lambda r: r["word"] == word)

    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("address", F.concat("host", "path"))
    fits = F.filter(F.flatten(F.transform(address_words(F.col("address")), fetched)), lambda r: F.rlike("address", r["pattern"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["level"], r["size"], r["action"], r["name"])))
    return parts.select("row", "host", "path", best.alias("rule"))


#: Site rules of the page report.
SITES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def page_verdicts(spark: SparkSession, data_dir: str, sites: dict[str, str] | None = None) -> DataFrame:
    """Whether each page may be used, by the rule of its site or else by unwanted words in its address."""
    rules = [site_rule(*x) for x in (SITES if sites is None else sites).items()] + [word_rule(w, BLOCK) for w in UNWANTED]
    judged = judged_pages(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select(
        "row.page_id", "host", "path", F.when(F.col("rule.level") == 1, F.col("rule.name")).alias("rule"),
        F.coalesce("rule.action", F.lit(ALLOW)).alias("verdict"),
    )
