"""Hash fingerprints for comparing long values without shuffling the values themselves."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

FINGERPRINT = ("fingerprint_1", "fingerprint_2")


def fingerprint(columns: Iterable[str]) -> dict[str, Column]:
    """Return the two `FINGERPRINT` columns, which form a 128-bit hash of the full values of `columns`.

    The probability of any collision among a trillion distinct values is about 10^-15.
    """
    # xxhash64 skips nulls, so add a null flag per column to distinguish (null, 'a') from ('a', null).
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return {
        name: expr(f"xxhash64({seed}, {hash_inputs})")
        for seed, name in enumerate(FINGERPRINT)
    }
