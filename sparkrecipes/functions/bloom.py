"""Bloom filter bits as Spark expressions.

A filter of `m` bits with `k` hash functions is stored as one
`array<bigint>` of ceil(m / 64) words. Bit positions come from `xxhash64`
seeded per hash function, so building and probing both run as ordinary
codegen expressions on the executors.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def bloom_size(expected_items: int, fpp: float) -> tuple[int, int]:
    """Optimal (bits, hashes) for `expected_items` keys at false-positive rate `fpp`."""
    n = max(int(expected_items), 1)
    m = max(64, math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    k = max(1, round(m / n * math.log(2)))
    return m, k


def bit_positions(key: Column, num_bits: int, num_hashes: int) -> list[Column]:
    """The `num_hashes` bit positions of `key`, each in [0, num_bits)."""
    return [F.pmod(F.xxhash64(F.lit(i), key), F.lit(num_bits)) for i in range(num_hashes)]


def might_contain(bits: Column, key: Column, num_bits: int, num_hashes: int) -> Column:
    """True when every bit of `key` is set in the word array `bits`.

    A NULL key is never contained.
    """
    checks = []
    for pos in bit_positions(key, num_bits, num_hashes):
        word = F.element_at(bits, (F.floor(pos / 64) + 1).cast("int"))
        shifted = F.call_function("shiftright", word, (pos % 64).cast("int"))
        checks.append(shifted.bitwiseAND(F.lit(1)) == F.lit(1))
    test = checks[0]
    for c in checks[1:]:
        test = test & c
    return key.isNotNull() & test
