"""Secrets in texts: known key formats, and other strings whose characters look random.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings are found by pattern. Any other
long unbroken string is a candidate. A window slides over it while the count of each character is
updated by one character in and one out, which gives the Shannon entropy of every window; the
string is reported if its most random window exceeds the limit of its character class (hexadecimal, one
case with digits, or mixed) and it isn't on the allow-list of harmless forms.

Defined cases: null texts are empty and have no spans; repeated rows are judged alike; other columns pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from homerange.llm.spans import find_spans, labelled, overlaps

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
MIN_VALUE = 6

CANDIDATE = r"(?:\G|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Character class, and the entropy in bits per character above which a window counts as random.
LIMITS = ((r"^[0-9A-Fa-f]+$", 2.9), (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.4), (r"^.", 3.7))
#: Harmless forms: UUIDs, paths and slugs of words, placeholders and plain runs of the alphabet.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[/_-]?(?:[A-Za-z]+|[0-9]{1,8})(?:[/_-](?:[A-Za-z]+|[0-9]{1,8}))*[/_=-]*$",
    r"(?i)example|placeholder|x{6}|0{8}|123456789|abcdefgh",
)

def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any `window` consecutive ASCII characters.

    It is log2(window) less the mean of c * log2(c) over the window's character counts c, whose sum is kept.
    """
    codes = F.transform(F.split(value, ""), lambda char: F.least(F.ascii(char), F.lit(127)))

    def slide(seen: Column, move: Column) -> Column:
        new, old = move["new"], move["old"]
        entering = F.get(seen["counts"], new)
        leaving = F.get(seen["counts"], old) + F.when(new == old, 1).otherwise(0)
        total = seen["total"] + _weight(entering + 1) - _weight(entering)
        total = total + F.when(old >= 0, _weight(leaving - 1) - _weight(leaving)).otherwise(0.0)
        counts = F.transform(
            seen["counts"],
            lambda count, code: count + F.when(code == new, 1).otherwise(0) - F.when(code == old, 1).otherwise(0),
        )
        n = seen["n"] + 1
        best = F.when(n >= window, F.least(seen["best"], total)).otherwise(seen["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"), n.alias("n"))

    old = F.concat(F.array_repeat(F.lit(-1), window), codes)
    moves = F.filter(F.arrays_zip(codes.alias("new"), old.alias("old")), lambda move: move["new"].isNotNull())
    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("best"), F.lit(0).alias("n")
    )
    return F.aggregate(moves, start, slide, lambda seen: math.log2(window) - seen["best"] / window)


def _looks_random(value: Column) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, window_entropy(value) > limit).otherwise(False)


def with_secret_spans(documents: DataFrame) -> DataFrame:
    """The spans of every document: the arrays assign, access and hex, `exact_spans`, and `spans` with kind `random`.

    The document's own columns are inside the struct `document`, so that no name can clash.
    """
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    assigned = find_spans(text, ASSIGN, text.rlike("[:=]"))
    whole = F.struct(*(documents[f"`{name}`"] for name in documents.columns))
    found = documents.select(
        whole.alias("document"),
        F.filter(assigned, lambda x: F.length(F.regexp_replace(x["value"], ASSIGN_NAME, "")) >= MIN_VALUE).alias("assign"),
        find_spans(text, ACCESS, F.contains(text, F.lit("AKIA"))).alias("access"),
        find_spans(text, HEX, digit | text.rlike("[a-f]{24}")).alias("hex"),
        find_spans(text, CANDIDATE, digit).alias("candidates"),
    )
    kinds = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    found = found.withColumn("exact_spans", labelled(kinds))
    random = F.filter(
        "candidates", lambda x: ~overlaps(F.col("exact_spans"), x["start"], x["end"]) & _looks_random(x["value"])
    )
    return found.withColumn("random", random).withColumn("spans", labelled(kinds | {"random": F.col("random")})).drop("candidates")
