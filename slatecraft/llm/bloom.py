"""Bloom filters over 64-bit hashes, built with Spark and probed inside tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

_SHIFTS = (0, 32)


def build_bloom_filter(df: DataFrame, column: str, target_bits: int) -> np.ndarray:
    """Build a Bloom filter from the hashes in `column`.

    Its size is `target_bits` rounded down to a power of two, with a minimum of 64 bits.
    """
    n_bits = 1 << max(target_bits.bit_length() - 1, 6)
    bit_indices = (
        shiftright(column, shift).bitwiseAND(n_bits - 1) for shift in _SHIFTS
    )
    nonzero_words = (
        df.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(expr("int(bit DIV 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indices of signed hashes that may be in the filter, or all if `bloom` is None."""
    indices = np.arange(len(hashes))
    for shift in _SHIFTS if bloom is not None else ():
        bit_indices = (hashes[indices] >> shift) & (64 * len(bloom) - 1)
        indices = indices[(bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    return indices
