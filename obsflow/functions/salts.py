"""Salting helpers for joining a DataFrame to its own aggregate, spreading skewed keys across tasks.

The aggregate records which salts occur for each key and is replicated only for those, so rare keys add no overhead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

NUM_SALTS = 64


def compute_salt(*columns: Column | str) -> Column:
    """Hash columns to a salt in ``[0, NUM_SALTS)``. The columns should vary across rows with the same key."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def collect_salt_mask(salt: Column) -> Column:
    """Aggregate a key's salts into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), salt))


def explode_salt_mask(mask_col: str) -> Column:
    """Explode a bitmask into one row per salt. Most masks have one bit set, so the salt is ``bit_count(mask - 1)``."""
    salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit(mask_col, salt) == 1
    )
    has_single_salt = (bit_count(mask_col) == 1) & (col(mask_col) > 0)
    return explode(
        when(has_single_salt, array(bit_count(col(mask_col) - 1))).otherwise(salts)
    )
