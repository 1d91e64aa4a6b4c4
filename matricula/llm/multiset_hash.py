"""Homomorphic multiset fingerprints of a text's paragraphs, built from native Spark expressions.

Each paragraph (non-empty line) is hashed to a vector of `LANES` integers. The fingerprint is the
sum of those vectors modulo 2**32 (Bellare and Micciancio, "A new paradigm for collision-free
hashing: incrementality at reduced cost", 1997). It is independent of paragraph order, sensitive to
paragraph counts, and can be updated incrementally without rehashing the rest of the text.

The hash values are signed and use only 16 of the 32 bits, so their sums remain a random projection
of the paragraph counts, which `fingerprint_similarity` relies on. They are derived from each
paragraph's SHA-256 digest with a non-cryptographic hash, so fingerprints resist accidental
collisions but not adversarial ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 64

_MODULUS = 1 << 32


def multiset_fingerprint(text: Column) -> Column:
    """Return the fingerprint of `text` as an array of `LANES` integers.

    Null, empty and newline-only texts produce all zeros.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc, lambda x, lane: x + F.shiftright(F.xxhash64(lane, digest), 48)
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        digests, zeros, add_digest, lambda acc: F.transform(acc, _wrap_to_int32)
    )


def insert(fingerprint: Column, delta: Column) -> Column:
    """Return `fingerprint` after adding the paragraphs whose fingerprint is `delta`."""
    return F.zip_with(
        fingerprint, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b)
    )


def delete(fingerprint: Column, delta: Column) -> Column:
    """Return `fingerprint` after removing the paragraphs whose fingerprint is `delta`."""
    return F.zip_with(
        fingerprint, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b)
    )


def combine_fingerprints(fingerprints: Column) -> Column:
    """Aggregate a group of rows, such as a shard, into one fingerprint of all their paragraphs."""
    sums = (F.sum(fingerprints[lane].cast("decimal(20)")) for lane in range(LANES))
    return F.array(*(_wrap_to_int32(F.coalesce(total, F.lit(0))) for total in sums))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    The estimation error is about 0.12. Identical fingerprints score exactly 1. A text with no
    paragraphs scores 0 against any different fingerprint.
    """

    def dot(u: Column, v: Column) -> Column:
        terms = F.zip_with(u, v, lambda a, b: a.cast("double") * b)
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(
        fingerprint, lambda lane: F.substring(F.hex(lane + 2 * _MODULUS), -8, 8)
    )
    return F.lower(F.array_join(digits, ""))


def _wrap_to_int32(total: Column) -> Column:
    return (F.pmod(total + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")
