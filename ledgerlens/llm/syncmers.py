"""Document fingerprints from closed syncmers, in SQL functions only.

A run of words is an anchor if the smallest hash among its inner runs lies at
one of its ends. That depends on nothing around it, so texts that share a
passage share its anchors wherever it stands. A fingerprint keeps every anchor
with its place in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_WORDS = 4
INNER_WORDS = 2
# An anchor is one number: its place (from 0, in words) above 32 bits of hash.
HASH_BITS = 32
LOW = (1 << HASH_BITS) - 1


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, k: int = ANCHOR_WORDS, s: int = INNER_WORDS) -> Column:
    """All closed syncmers of a text with their places: array<long> in text order.

    ``s`` is at least half of ``k`` and at most ``k`` - 2. Texts of fewer than
    ``k`` words give one hash of all their words; texts without words, and
    NULL, give none. Equal texts have equal fingerprints; so have texts that
    differ in white space only.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    low = F.lit(LOW)

    def of_words(h: Column) -> Column:
        inner = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, s)]))

        def of_inner(m: Column) -> Column:
            def pick(x: Column, i: Column) -> Column:
                last = F.get(m, i + (k - s))
                between = F.array_min(F.array(*[F.get(m, i + j) for j in range(1, k - s)]))
                placed = F.shiftleft(i.cast("long"), HASH_BITS).bitwiseOR(F.xxhash64(x, last).bitwiseAND(low))
                return F.when(F.least(x, last) <= between, placed)

            return F.filter(F.transform(F.slice(m, 1, F.size(m) - (k - 1)), pick), lambda a: a.isNotNull())

        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h).bitwiseAND(low))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(h) >= k, let(inner, of_inner)).otherwise(short)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def anchors(text: Column, k: int = ANCHOR_WORDS, s: int = INNER_WORDS) -> Column:
    """The hashes of a text's fingerprint without their places, repeats included."""
    return F.transform(fingerprint(text, k, s), lambda x: x.bitwiseAND(F.lit(LOW)))


def _placed(f: Column, side: int) -> Column:
    """One key per anchor: its hash, the anchor before it and the words between; ``side`` is the last bit."""

    def key(x: Column, i: Column) -> Column:
        before = F.get(f, i - 1)
        words = F.shiftright(x, HASH_BITS) - F.shiftright(before, HASH_BITS)
        return F.xxhash64(x.bitwiseAND(F.lit(LOW)), before.bitwiseAND(F.lit(LOW)), words)

    return F.transform(f, lambda x, i: key(x, i).bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(side)))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, 0 to 1, from their fingerprints.

    Anchors match if their hashes are equal and they stand equally far behind
    equal anchors, so a passage matches wherever it stands, but its words in
    another order do not. Every anchor matches one other at most: a passage
    that one text repeats counts as often as both hold it. Two fingerprints
    without anchors are alike (1).
    """
    # Equal keys lie side by side, those of ``a`` first; ``spare`` counts the ones of ``a`` not matched yet.
    keys = F.sort_array(F.concat(_placed(a, 0), _placed(b, 1)))
    start = F.struct(F.lit(0).cast("long").alias("key"), F.lit(0).alias("spare"), F.lit(0).alias("matched"))

    def step(state: Column, x: Column) -> Column:
        key = x.bitwiseAND(F.lit(-2))
        spare = F.when(state["key"] == key, state["spare"]).otherwise(F.lit(0))
        of_b = x.bitwiseAND(F.lit(1)) == 1
        return F.struct(
            key.alias("key"),
            F.when(~of_b, spare + 1).otherwise(F.greatest(spare - 1, F.lit(0))).alias("spare"),
            (state["matched"] + F.when(of_b & (spare > 0), F.lit(1)).otherwise(F.lit(0))).alias("matched"),
        )

    matched = F.aggregate(keys, start, step, lambda state: state["matched"])
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(let(matched, lambda m: m / (total - m)))


def as_text(fingerprint_col: Column) -> Column:
    """A fingerprint as one string of 16 lowercase hex digits per anchor: its place, then its hash."""
    return F.lower(F.array_join(F.transform(fingerprint_col, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
