"""Pre-filter a large table with a Bloom filter on the join keys to reduce shuffle size.

Spark injects a runtime Bloom filter only if the keys come from a selective scan of a few megabytes. This module
builds a split-block filter by aggregation: each key hashes to one block and sets one bit in each of its words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast bitset at 32 MiB. With 25 million keys, the false positive rate is about 1%.
NUM_BLOCKS = 1 << 19

_WORDS = range(8)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, plus some false positives, without shuffling ``df``.

    The filter has one row per non-empty block, so at most ``num_blocks`` regardless of the key count. More keys
    only raise the false positive rate. Callers must follow this with an exact join.
    """
    key_cols = ", ".join(keys_df.columns)
    block_id = f"pmod(xxhash64({key_cols}), {num_blocks})"
    masks = [
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key_cols}), {6 * word}) & 63))"
        for word in _WORDS
    ]
    word_aggs = (
        F.expr(f"bit_or({masks[word]}) AS bloom_word_{word}") for word in _WORDS
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{block_id} AS bloom_block")).agg(*word_aggs)
    conditions = [
        f"bloom_block = {block_id}",
        *(f"(bloom_word_{word} & {masks[word]}) != 0" for word in _WORDS),
    ]
    return df.join(
        F.broadcast(bloom_filter), F.expr(" AND ".join(conditions)), "left_semi"
    )
