"""Weighted SimHash (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012) as column expressions.

A *feature* is a 64-bit hash with its weight stored in the low bits, so an array of longs is a weighted multiset.
"""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    expr,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

BITS = 64
MAX_WEIGHT = 15


def feature(hash_col: Column, weight: Column) -> Column:
    return hash_col.bitwiseAND(~MAX_WEIGHT).bitwiseOR(weight.cast("long"))


class Votes:
    """Per-bit SimHash counters, packed into an array of longs. Each sums the weights of the features that set its bit.

    ``capacity`` is the maximum total weight to be summed. It sets the lane width and does not affect the fingerprints.
    """

    def __init__(self, capacity: int):
        self.words = next(
            lane_width
            for lane_width in (16, 32, 64)
            if capacity < 2 ** (lane_width - 1)
        )
        self._ones = sum(1 << bit for bit in range(0, BITS, self.words))

    def sum_of(self, features: str, over: str = "") -> Column:
        """Build the aggregate that computes the counters, or a window aggregate if given an ``OVER`` clause."""
        weight = f"({features} & {MAX_WEIGHT})"
        bits = f"xxhash64({features})"
        sums = [
            f"sum({weight} * (shiftright({bits}, {word}) & {self._ones}L)) {over}"
            for word in range(self.words)
        ]
        return expr(f"array({', '.join(sums)})")

    def fingerprint(
        self, weight: str, votes: str, baseline_votes: str | None = None
    ) -> Column:
        """Set each bit whose counter in ``votes``, minus ``baseline_votes`` if given, exceeds half of ``weight``."""
        # Bias each counter so that a majority reaches a power of two and sets the same carry bit in every lane.
        carry_bit = self.words - 2
        bias = f"({2**carry_bit - 1}L - shiftright({weight}, 1)) * {self._ones}L"
        terms = []
        for word in range(self.words):
            delta = f"get({votes}, {word})" + (
                f" - get({baseline_votes}, {word})" if baseline_votes else ""
            )
            terms.append(
                f"shiftleft(shiftright({delta} + {bias}, {carry_bit}) & {self._ones}L, {word})"
            )
        return expr(" | ".join(terms))


def block_keys(fingerprint: Column, size: Column, num_blocks: int) -> Column:
    """Return one key per fingerprint block, packing its bits, its index and ``size`` from low bits to high."""
    width = BITS // num_blocks
    values = [
        shiftrightunsigned(fingerprint, width * block).bitwiseAND(2**width - 1)
        for block in range(num_blocks)
    ]
    return array(
        *(
            shiftleft(size.cast("long") * num_blocks + i, width) + value
            for i, value in enumerate(values)
        )
    )


def block_flips(radius: int, num_blocks: int) -> list[int]:
    """Return the bit-flip masks used to index a block.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // num_blocks`` bits in some block, so
    the lookup never misses a match.
    """
    if num_blocks < 2 or BITS % num_blocks or radius < 0:
        raise ValueError(
            f"blocks must be at least 2 and divide {BITS}, and radius must not be negative"
        )
    flips = (
        bits
        for n in range(radius // num_blocks + 1)
        for bits in combinations(range(BITS // num_blocks), n)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]


def encode_multiset(features: Column) -> Column:
    """Make duplicates in a sorted feature array distinct, so that set operations treat it as a multiset."""

    def encode_occurrence(value: Column, i: Column) -> Column:
        ordinal = i + 1 - array_position(features, value)
        return when(
            value == get(features, i - 1), value.bitwiseXOR(ordinal * (MAX_WEIGHT + 1))
        ).otherwise(value)

    return transform(features, encode_occurrence)


def total_weight(features: Column) -> Column:
    return aggregate(
        features, lit(0).cast("long"), lambda acc, x: acc + x.bitwiseAND(MAX_WEIGHT)
    )
