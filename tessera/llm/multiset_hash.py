"""Fingerprints of documents that add up paragraph by paragraph.

Each paragraph hashes to a wide vector of small numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, each place modulo 2^16. The
sentences of a paragraph can join the sum, so that a paragraph changed in part
still counts for the sentences that it keeps. Equal
bags of paragraphs have equal sums in whatever order, and a paragraph is added or
taken away by adding or subtracting its vector. Sums of unrelated paragraphs are
nearly orthogonal, so the angle between two fingerprints also estimates how much
two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers that hold three places of 16 bits each, 20 bits apart, so that no carry reaches the next place.
#: The likeness of unrelated documents strays from 0 by about one over the root of the number of places, here 258.
WORDS = 86
SHIFTS = (0, 20, 40)
PLACES = sum(0xFFFF << s for s in SHIFTS)
VALUES = sum(0xFF << s for s in SHIFTS)
#: Subtracting modulo 2^16 borrows from a bit above each place.
BORROWS = sum(0x10000 << s for s in SHIFTS)
ONES = sum(1 << s for s in SHIFTS)
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"


def paragraphs(text: Column) -> Column:
    """Non-empty lines of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")


def paragraphs_and_sentences(text: Column) -> Column:
    """Non-empty lines of a text, each followed by its sentences if it has more than one."""
    return F.flatten(F.transform(paragraphs(text), lambda p: F.concat(
        F.array(p), F.filter(F.split(p, SENTENCE_END), lambda s: (s != "") & (s != p)))))


def digest(part: Column) -> Column:
    """Two hashes of a paragraph; the second reads it with another seed, so it doesn't follow from the first."""
    return F.struct(F.xxhash64(part).alias("a"), F.xxhash64(F.lit(1), part).alias("b"))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def bag_vector(parts: Column) -> Column:
    """The sum of the vectors of an array of paragraphs; the last number counts them."""
    # The place goes in before the second hash: hashed last, it would see only 64 bits of the pair.
    places = F.array(*(F.lit(i).cast("long") for i in range(WORDS)))
    zeros = F.array_repeat(F.lit(0).cast("long"), WORDS)
    def summed(digests: Column) -> Column:
        sums = F.aggregate(digests, zeros, lambda total, d: F.zip_with(
            total, places, lambda t, i: (t + F.xxhash64(d["a"].bitwiseXOR(i), d["b"]).bitwiseAND(VALUES)).bitwiseAND(PLACES)))
        return F.concat(sums, F.array(F.size(digests).cast("long")))
    return _once(F.transform(parts, digest), summed)


def add(left: Column, right: Column) -> Column:
    """The vector of both bags together."""
    return _combined(left, right, lambda a, b: (a + b).bitwiseAND(PLACES), lambda a, b: a + b)


def subtract(left: Column, right: Column) -> Column:
    """The vector of the left bag after the right one's paragraphs are taken out of it."""
    return _combined(left, right, lambda a, b: (a + F.lit(BORROWS) - b).bitwiseAND(PLACES), lambda a, b: a - b)


def _combined(left: Column, right: Column, place, count) -> Column:
    sums = F.zip_with(F.slice(left, 1, WORDS), F.slice(right, 1, WORDS), place)
    return F.concat(sums, F.array(count(left[WORDS], right[WORDS])))


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(v), 15, "0")), ""))


def _centred(vector: Column) -> Column:
    """Each place less its mean over random paragraphs, as a signed number."""
    mean = vector[WORDS].bitwiseAND(511) * 128
    # The mean leaves the three places of a number at once; they stay 32768 too high until they are read.
    words = F.transform(F.slice(vector, 1, WORDS),
                        lambda w: (w + F.lit(BORROWS + 32768 * ONES) - mean * ONES).bitwiseAND(PLACES))

    def signed(shift: int):
        return lambda w: F.shiftright(w, shift).bitwiseAND(0xFFFF) - 32768
    return _once(words, lambda w: F.concat(*(F.transform(w, signed(s)) for s in SHIFTS)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of paragraphs that two fingerprints have in common: 1 when equal, near 0 when unrelated."""
    zero = F.lit(0).cast("long")

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), zero, lambda s, v: s + v).cast("double")

    def square(a: Column) -> Column:
        return F.aggregate(a, zero, lambda s, x: s + x * x).cast("double")
    pair = F.struct(_centred(left).alias("a"), _centred(right).alias("b"))
    cosine = _once(pair, lambda p: F.coalesce(
        F.try_divide(dot(p["a"], p["b"]), F.sqrt(square(p["a"]) * square(p["b"]))), F.lit(0.0)))
    return F.when(left == right, F.lit(1.0)).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))
