"""Bloom filtering of wide rows before a join with a table that may be too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
"""Maximum number of 64-bit blocks in a filter, which keeps it safe to broadcast."""

_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 4


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key may be in `keys_df`, without shuffling `df`.

    This uses a blocked Bloom filter with a false positive rate of about 0.5%, so an exact join must follow. Beyond
    four million keys the filter stops growing and that rate rises, but there are never false negatives.

    Key types must match on both sides, and matching is null-safe. `keys_df` is read twice, so stage it first.
    """
    n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(*key)
    block = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_blocks
    mask = _bit_mask(key_hash)
    bloom_filter = keys_df.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block == F.col("_block")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask within its block. Each bit position is taken from six low-order bits of the hash."""
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
