"""A Bloom filter built from DataFrame operations, for filtering documents at scan time.

Joining texts to a key table would shuffle the whole corpus. This filter is broadcast instead, and
its size is bounded regardless of the number of keys. It has no false negatives. Above roughly ten
million keys, false positives become increasingly common; they add work but must not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clickloom.llm.documents import unique_column_name
from clickloom.operators.pinning import checkpoint

# Maximum number of 64-bit words in the filter table.
MAX_WORDS = 1 << 20


class KeyFilter:
    """A Bloom filter over the values of a single-column DataFrame."""

    def __init__(self, keys: DataFrame):
        slot, mask = _slot_and_mask(keys[0])
        self._words = checkpoint(
            keys.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
        )

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column that is false only if the key is null or definitely absent."""
        slot_column = unique_column_name(df, "filter_slot")
        bits_column = unique_column_name(df, "filter_bits")
        slot, mask = _slot_and_mask(key)
        filter_df = broadcast(self._words.toDF(slot_column, bits_column))
        joined_df = df.join(filter_df, slot == col(slot_column), "left")
        might_contain = key.isNotNull() & col(bits_column).bitwiseAND(mask).eqNullSafe(
            mask
        )
        return joined_df.withColumn(name, might_contain).drop(slot_column, bits_column)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and all other rows."""
        flag_column = unique_column_name(df, "found")
        flagged_df = self.mark(df, key, flag_column)
        return flagged_df.where(col(flag_column)).drop(flag_column), flagged_df.where(
            ~col(flag_column)
        ).drop(flag_column)


def _slot_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the filter and a mask of the two bits it sets."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 48)
    )
    return pmod(key_hash, lit(MAX_WORDS)), first_bit.bitwiseOR(second_bit)
