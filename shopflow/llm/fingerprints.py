"""Order-aware MinHash fingerprints, whose likeness falls with the edit distance of texts.

A text is read as its k-mers of words, each numbered by how often it occurred
before, so that repetitions count.  Numbered k-mers are hashed into a fixed number
of bins; each bin selects its smallest two, puts them back into text order, and
hashes that tuple.  Texts agree in a bin only if they share both k-mers and
have them in the same order, so moved passages lower the likeness too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 2
BIN_BITS = 6

# The low bits of a sorted hash hold the k-mer's place in the text.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside."""
    return F.transform(F.array(value), use)[0]


def tagged(hashed: Column, place: Column) -> Column:
    """A hash that sorts by its high bits and carries a place in its low bits."""
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def same_hash(a: Column, b: Column) -> Column:
    return F.shiftrightunsigned(a.bitwiseXOR(b), PLACE_BITS) == 0


def equal_before(ordered: Column, at: Column) -> Column:
    """How many elements before ``at`` have the same hash, where one does: by binary search in the sorted array."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(PLACE_BITS))])

    def widen(found: Column, step: Column) -> Column:
        there = at - found - step
        return F.when((there >= 0) & same_hash(F.get(ordered, there), F.get(ordered, at)), found + step).otherwise(found)

    alone = ~same_hash(F.get(ordered, at - 2), F.get(ordered, at))
    return F.when(F.coalesce(alone, F.lit(True)), F.lit(1)).otherwise(F.aggregate(steps, F.lit(0), widen))


def bin_of(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def numbered_kmers(words: Column) -> Column:
    """Sorted hashes of the k-mers with their occurrence numbers, each with its place.

    The first occurrence keeps the k-mer's hash, later ones get new hashes.  A
    shorter text is one k-mer.
    """
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - KMER_WORDS, F.lit(0)))
    kmers = F.sort_array(F.transform(places, lambda i: tagged(F.xxhash64(*[F.get(words, i + k) for k in range(KMER_WORDS)]), i)))

    def number(ordered: Column) -> Column:
        def renewed(x: Column, i: Column) -> Column:
            return tagged(F.xxhash64(x.bitwiseAND(F.lit(~PLACE)), equal_before(ordered, i)), x)

        return F.transform(ordered, lambda x, i: F.when(same_hash(F.get(ordered, i - 1), x), renewed(x, i)).otherwise(x))

    return F.sort_array(let(kmers, number))


def bin_tuples(numbered: Column) -> Column:
    """For every bin with k-mers, its number and a hash of its two smallest in text order, as one number of 32 bits."""

    def chosen(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: ~bin_of(F.get(ordered, i - 2)).eqNullSafe(bin_of(x)))

    def join(pairs: Column) -> Column:
        def tuple_hash(x: Column, i: Column) -> Column:
            after = F.get(pairs, i + 1)
            in_order = x.bitwiseAND(F.lit(PLACE)) <= after.bitwiseAND(F.lit(PLACE))
            first, second = x.bitwiseAND(F.lit(~PLACE)), after.bitwiseAND(F.lit(~PLACE))
            both = F.when(in_order, F.xxhash64(first, second)).otherwise(F.xxhash64(second, first))
            hashed = F.when(bin_of(after) == bin_of(x), both).otherwise(F.xxhash64(first))
            number = F.shiftleft(bin_of(x), 32 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(hashed, 32 + BIN_BITS))
            return F.when(~bin_of(F.get(pairs, i - 1)).eqNullSafe(bin_of(x)), number)

        return F.array_compact(F.transform(pairs, tuple_hash))

    return let(let(numbered, chosen), join)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as an array of at most 64 numbers; equal texts have equal ones.

    Words are what stands between white space.  Null counts as the empty text, whose
    fingerprint has one bin.
    """
    return let(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda words: bin_tuples(numbered_kmers(words)))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, among those that either fingerprint fills, in which both agree (0 to 1)."""
    bins_a, bins_b = (F.transform(c, lambda x: F.shiftrightunsigned(x, 32 - BIN_BITS)) for c in (a, b))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins_a, bins_b)).cast("double")


def as_text(printed: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each bin."""
    return F.array_join(F.transform(printed, lambda x: F.lpad(F.hex(x), 8, "0")), "")
