"""Look up values of 64-bit keys inside tasks: a few keys exactly, or frequent keys from a table of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class FrequentKeys:
    """A hash table with one key per slot, looked up for whole arrays at once.

    Distinct keys whose slot is taken by another go to a smaller table, spread
    anew, so every key given is found.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, slots_log2: int, spread: np.uint64 = _SPREAD):
        self.shift, self.spread = np.uint64(64 - slots_log2), spread
        self.keys = np.zeros(1 << slots_log2, dtype=np.uint64)
        self.values = np.full(1 << slots_log2, np.nan, dtype=values.dtype)
        at = (keys * spread) >> self.shift
        self.keys[at] = keys
        self.values[at] = values
        taken = self.keys[at] != keys
        self.others = None
        if taken.any():
            # The product of odd numbers is odd: another multiplier for each table.
            smaller = max(4, int(taken.sum()).bit_length() + 1)
            self.others = FrequentKeys(keys[taken], values[taken], smaller, (np.array([spread]) * _SPREAD)[0])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of ``keys``, 0 where missing, and which ones are missing."""
        at = (keys * self.spread) >> self.shift
        values = self.values[at]
        missing = (self.keys[at] != keys) | np.isnan(values)
        values[missing] = 0
        if self.others is not None:
            left = np.flatnonzero(missing)
            values[left], missing[left] = self.others.find(keys[left])
        return values, missing


class FewKeys:
    """Every one of a few thousand distinct keys, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of ``keys``, 0 where missing, and which ones are missing."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        missing = self.keys[at] != keys
        return np.where(missing, 0, self.values[at]), missing


def by_frequency(table: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` (with column ``count``) of the highest counts, at most ``most`` of them, and the others.

    Counts are grouped in steps of about 9 %; whole steps are taken from the
    top, so neither a sort nor the driver sees the table.
    """
    step = F.floor(F.log2(F.col("count") + 1) * 8).cast("int")
    sizes = table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, taken = 1 << 20, 0
    for row in sizes:
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    return table.where(step >= least), table.where(step < least)
