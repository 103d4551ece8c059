"""URL filters: host rules, and exact membership in a long list of keys by a cascade of Bloom filters.

The first filter holds the listed keys. The keys that it lets through wrongly are known, because the cascade is
built over the complete universe of keys that will ever be asked; they go into the second filter, the
listed keys that this one holds wrongly into the third, and so on until no key is in doubt. A lookup only
evaluates hash functions, with no join, and is exact for every key of the universe.

Defined cases: a null URL, or one without ://, has an empty host and path and is not listed; listed keys outside
of the universe are ignored; repeated keys count once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from homerange.llm.storage import stored

#: Share of foreign keys that the filters after the first let through.
LEAK = 1 / 16
#: The filters travel inside the query plan; a longer list belongs into a join.
MAX_BITS = 1 << 28


def url_host(url: Column) -> Column:
    """From after :// to the next / ? or #, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From after the host to the next ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, as in `example.net/en/`, whose host is the URL's or above it and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


@dataclass(frozen=True)
class BloomLevel:
    salt: int
    hashes: int
    words: tuple[int, ...]

    def holds(self, key: Column) -> Column:
        """Whether all of the key's bits are set."""
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        passed = F.lit(True)
        for at in _positions(key, self.salt, self.hashes, 64 * len(self.words)):
            word = F.get(words, F.floor(at / 64).cast("int"))
            bit = F.call_function("shiftrightunsigned", word, F.pmod(at, F.lit(64)).cast("int"))
            passed = passed & (bit.bitwiseAND(F.lit(1)) == 1)
        return passed


def _positions(key: Column, salt: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(salt), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


def bloom_level(keys: DataFrame, count: int, leak: float, salt: int) -> BloomLevel:
    """A filter for the `key` column that lets about `leak` of all other keys through."""
    words = math.ceil(count * math.log2(1 / leak) / math.log(2) / 64) + 1
    if 64 * words > MAX_BITS:
        raise ValueError(f"{count} keys need more than {MAX_BITS} bits; join with the list instead")
    hashes = max(1, round(math.log2(1 / leak)))
    at = F.explode(F.array(*_positions(F.col("key"), salt, hashes, 64 * words)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)).cast("int"))
    set_bits = keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = {row["word"]: row["bits"] for row in set_bits.collect()}  # at most `words` rows
    return BloomLevel(salt, hashes, tuple(found.get(i, 0) for i in range(words)))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell listed keys from all others of the universe. Both frames have the column `key`."""
    known = stored(universe.select("key").where("key IS NOT NULL").distinct())
    inside = stored(known.join(listed.select("key").distinct(), "key", "left_semi"))
    outside = stored(known.join(inside, "key", "left_anti"))
    n, others = inside.count(), outside.count()
    levels: list[BloomLevel] = []
    while n:
        leak = LEAK if levels else min(0.5, max(n, 1) / max(2 * others, 1))
        levels.append(bloom_level(inside, n, leak, len(levels)))
        inside, outside = stored(outside.where(levels[-1].holds(F.col("key")))), inside
        n = inside.count()
    return levels


def is_listed(key: Column, levels: list[BloomLevel]) -> Column:
    """Exact membership for keys of the universe: the first filter that rejects the key decides."""
    verdict = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        verdict = F.when(level.holds(key), verdict).otherwise(i % 2 == 1)
    return F.coalesce(key.isNotNull() & verdict, F.lit(False))


def judge_urls(pages: DataFrame, listed: DataFrame, block: list[str], allow: list[str]) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`; without a rule, listed URLs are blocked.

    `listed` has the column `key`: host and path of blocked pages.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    cascade = build_cascade(listed, pages.select(F.concat(host, path).alias("key")))
    rule = matching_rule(host, path, block + allow)
    ruled = F.when(rule.isin(block), "block").when(rule.isin(allow), "allow")
    other = F.when(is_listed(F.concat(host, path), cascade), "block").otherwise("allow")
    return pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": F.coalesce(ruled, other)})
