"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a document's vectors are summed lane by lane modulo
2^32 (Bellare and Micciancio, 1997). The result is independent of paragraph order, and inserting or
deleting a paragraph is a single addition or subtraction that doesn't need the rest of the text.

A paragraph contributes only a signed 16-bit value to each lane, so the sums are also a random
projection of the paragraph counts, and the angle between two fingerprints estimates similarity.
The hash protects against accidental collisions, but not adversarial ones.

Everything here is a column expression: there is no shuffle and no Python on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 128

_LANE_BITS = 32
_PARAGRAPH_BITS = 16


def _wrap_int32(lane: Column) -> Column:
    """Wrap a lane's sum modulo 2^32 to a signed integer."""
    return shiftright(shiftleft(lane, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def _accumulate(lanes: Column, text: Column, sign: int) -> Column:
    """Add `sign` times the hash vector of each paragraph in `text` to the lanes."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        def update_lane(total: Column, lane: Column) -> Column:
            value = shiftright(xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)
            return total + value if sign > 0 else total - value

        return transform(acc, update_lane)

    return transform(
        aggregate(digests, lanes.cast("array<bigint>"), add_digest), _wrap_int32
    )


def fingerprint(text: Column, num_lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text as an array of integers.

    A paragraph is a non-empty line. A null text, or one with no paragraphs, returns all zeros.
    """
    return insert_paragraphs(array_repeat(lit(0), num_lanes), text)


def insert_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` anywhere in the document."""
    return _accumulate(base_fingerprint, text, 1)


def delete_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text`, which must be present."""
    return _accumulate(base_fingerprint, text, -1)


def combine(first: Column, second: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two documents."""
    return zip_with(first, second, lambda a, b: _wrap_int32(a.cast("long") + b))


def estimate_cosine_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of paragraph counts from two fingerprints, clamped to [0, 1].

    Equal fingerprints give exactly 1; otherwise the standard error is at most 1 / sqrt(num_lanes).
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    cosine = try_divide(
        dot(first, second), sqrt(dot(first, first) * dot(second, second))
    )
    clamped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(first == second, 1.0).otherwise(clamped)


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    unsigned = transform(
        lanes, lambda lane: lane.cast("long").bitwiseAND(2**_LANE_BITS - 1)
    )
    return lower(array_join(transform(unsigned, lambda n: lpad(F.hex(n), 8, "0")), ""))


def fingerprint_documents(documents: DataFrame, num_lanes: int = LANES) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each document's full `text`.

    Texts with the same multiset of paragraphs get the same fingerprint; null and empty texts get
    all zeros. No other column is read, and duplicate rows are preserved.
    """
    return documents.withColumn("fingerprint", fingerprint(col("text"), num_lanes))
