"""Pre-filter rows whose join key is missing from another table, ahead of a sort or shuffle.

Uses a blocked Bloom filter stored as a DataFrame: each key's hash selects one 64-bit word and a few bits within it.
Only non-zero words are stored, at most ``2 ** WORD_BITS``, so the filter can be broadcast regardless of the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One million words take 16 MB. With eight million keys, the false positive rate is about 1 in 30.
WORD_BITS = 20

_BITS_PER_KEY = 4


def bloom_filter_rows(df: DataFrame, keys: DataFrame, key_column: str) -> DataFrame:
    """Keep rows whose ``key_column`` is in ``keys``, plus a few false positives. Both key columns must be integers."""
    hash_sql = f"xxhash64(bigint({key_column}))"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - WORD_BITS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(bitmask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("bloom_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
