"""Judge page addresses by lists, with exact membership from a cascade of Bloom filters.

A Bloom filter errs only one way: it passes some keys that aren't listed.  When
every key that will ever be asked for is known, those errors can be found and
filtered in turn.  Level 1 encodes the listed keys, level 2 the unlisted keys
that level 1 lets through, level 3 the listed keys that level 2 catches by
mistake, and so on until a level makes no error.  The corpus is that complete
set of keys, so membership is exact although no page is ever joined to a list.

Each level is made precise enough for the keys it will be asked for: it lets about
a quarter as many wrong ones through as it has keys.  So levels shrink, and all of them
together grow with the lists and only with the logarithm of the corpus.

A page is judged by its host with all parent domains, each with the beginnings
of its path that are as long as some listed path.  The longest listed key wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import carried
from billfold.storage import new_run_dir, write_parquet

#: Host and start of the path, with the verdict on all pages below; the longest key wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Sites that are blocked unless a rule says otherwise.
BLOCKED_SITES = tuple(
    f"{name}.example.{domain}/"
    for name in ("adult-x", "casino-win", "free-bets", "spam-farm")
    for domain in ("com", "net", "org")
)
_MOST_HASHES = 16


@dataclass
class Level:
    """One Bloom filter: 64-bit words, a salt for its hashes, and how many bits each key has."""

    words: list[int]
    salt: int
    hashes: int

    def passes(self, key: Column) -> Column:
        bits = F.lit(self.words).cast("array<bigint>")
        found = F.lit(True)
        for position in _positions(key, self.salt, self.hashes, 64 * len(self.words)):
            word = F.get(bits, F.floor(position / 64).cast("int"))
            found = found & (F.getbit(word, (position % 64).cast("int")) == 1)
        return found


def _positions(key: Column, salt: int, hashes: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt), F.lit(i)), F.lit(n_bits)) for i in range(hashes)]


def build_level(keys: DataFrame, n_keys: int, n_others: int, salt: int) -> Level:
    """A filter of ``keys`` that ``n_others`` other keys will meet."""
    errors = min(n_keys / (4 * max(n_others, 1)), 0.25)
    hashes = min(math.ceil(-math.log2(errors)), _MOST_HASHES)
    bits_per_key = -hashes / math.log1p(-(errors ** (1 / hashes)))
    n_words = math.ceil(n_keys * bits_per_key / 64)
    position = F.explode(F.array(*_positions(F.col("key"), salt, hashes, 64 * n_words))).alias("position")
    words = (
        keys.select(position)
        .groupBy(F.floor(F.col("position") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits"))
    )
    filled = dict(words.toLocalIterator())
    return Level([filled.get(i, 0) for i in range(n_words)], salt, hashes)


def build_cascade(listed: Iterable[str], universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` (column key, distinct) are listed."""
    listed = sorted(set(listed))
    positive = universe.where(F.col("key").isin(listed))
    negative = universe.where(~F.col("key").isin(listed))
    levels: list[Level] = []
    encoded, other = positive, negative
    n_keys, n_others = encoded.count(), other.count()
    while n_keys:
        levels.append(build_level(encoded, n_keys, n_others, len(levels)))
        encoded, other = other.where(levels[-1].passes(F.col("key"))), encoded
        n_keys, n_others = encoded.count(), n_keys
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether the first level that doesn't pass the key is an even one."""
    answer = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        answer = F.when(level.passes(key), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def _address(url: Column) -> tuple[Column, Column]:
    pattern = "://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def _candidates(keys: Iterable[str]) -> Column:
    """All keys of the given shapes that a page's host and path fit."""
    keys = list(keys)
    depth = max((k.partition("/")[0].count(".") + 1 for k in keys), default=1)
    lengths = sorted({len(k) - k.find("/") for k in keys})
    labels = F.split("host", r"\.")
    n_labels = F.least(F.size(labels), F.lit(depth))
    hosts = F.transform(F.sequence(F.lit(1), n_labels), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    return F.flatten(
        F.transform(
            hosts,
            lambda host: F.filter(
                F.array(*(F.when(F.length("path") >= n, F.concat(host, F.substring("path", 1, n))) for n in lengths)),
                lambda key: key.isNotNull(),
            ),
        )
    )


def judge_pages(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    blocked: Iterable[str] = BLOCKED_SITES,
) -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict, site (the blocked site, if any), others.

    A null url, or one without ``://``, has an empty host and path, fits no
    list and is allowed.  Repeated rows get the same verdict.  An empty table
    gives an empty table.
    """
    host, path = _address(F.col("url"))
    blocked = tuple(blocked)
    pages = carried(pages, "page_id", "url").withColumns({"host": host, "path": path})
    pages = pages.withColumn("keys", _candidates([*rules, *blocked]))
    keys = pages.select(F.explode("keys").alias("key")).distinct()
    universe = write_parquet(keys, new_run_dir(pages.sparkSession, "url-keys"))
    lists = {
        "allow": [k for k, verdict in rules.items() if verdict == "allow"],
        "block": [k for k, verdict in rules.items() if verdict == "block"],
        "site": blocked,
    }
    cascades = {name: build_cascade(listed, universe) for name, listed in lists.items()}

    def longest(name: str) -> Column:
        found = F.filter("keys", lambda key: is_listed(key, cascades[name]))
        return F.array_max(F.transform(found, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"), F.lit(name).alias("verdict"))))

    judged = pages.withColumns({"rule": F.greatest(longest("allow"), longest("block")), "site": longest("site")["key"]})
    verdict = F.coalesce("rule.verdict", F.when(F.col("site").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("rule.key").alias("rule"), verdict.alias("verdict"), "site", "others")
