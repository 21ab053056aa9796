"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) made of built-in functions only.

A key hashes to one block of 512 bits and sets one bit in each of its eight words. A block is a
row, so building is one aggregate and a probe is one look-up in a broadcast table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.numbers import named
from orelens.scratch import materialize

_WORDS = [f"word_{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


class BlockedBloomFilter:
    """The keys in a one-column DataFrame, as a filter of at most ``max_bytes``.

    With 16 bits per key, about one absent key in a thousand passes. Keys beyond what ``max_bytes``
    has room for only raise that share; a key that is present always passes.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 32 << 20
    ):
        wanted = -(-keys.count() * bits_per_key // _BLOCK_BITS)
        self.block_count = max(min(wanted, max_bytes * 8 // _BLOCK_BITS), 1)
        self._blocks = materialize(
            keys.select(*self._addressed(named(keys.columns[0])))
            .groupBy("block")
            .agg(
                *(
                    F.expr(f"bit_or({_bit_mask_sql(word)})").alias(word)
                    for word in _WORDS
                )
            )
        )

    def mark(self, rows: DataFrame, key: Column, flag: str) -> DataFrame:
        """The rows with a new column that is false only where the key is surely absent."""
        all_set = " AND ".join(
            f"({word} & {_bit_mask_sql(word)}) != 0" for word in _WORDS
        )
        return (
            rows.select(
                F.struct(*map(named, rows.columns)).alias("row"), *self._addressed(key)
            )
            .join(F.broadcast(self._blocks), "block", "left")
            .select("row.*", F.expr(f"coalesce({all_set}, false)").alias(flag))
        )

    def _addressed(self, key: Column) -> tuple[Column, Column]:
        bits = F.xxhash64(key)
        return F.pmod(F.xxhash64(bits), F.lit(self.block_count)).alias(
            "block"
        ), bits.alias("bits")


def _bit_mask_sql(word: str) -> str:
    """SQL for the key's one bit in this word, which six bits of its hash choose."""
    return f"shiftleft(1L, int(shiftright(bits, {6 * _WORDS.index(word)}) & 63))"
