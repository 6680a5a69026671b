"""Pre-filter a large table before a shuffle join using a Bloom filter of the other side's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

FILTER_WORDS = 1 << 21

_BITS_PER_KEY = 4


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Filter `df` to the rows whose `key` may be in `keys_df`, without shuffling `df`.

    Each key sets a few bits in one of `num_words` 64-bit words. Only non-zero words are
    broadcast, so at most `num_words` (index, bits) pairs are sent, regardless of the size of
    `keys_df`. There are no false negatives. At the default size, the false positive rate is
    about 1% for ten million keys and approaches 100% far beyond that.
    """
    word_index = pmod(xxhash64(key), lit(num_words))
    positions = (
        f"int(shiftright(xxhash64({key}), {58 - 6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
