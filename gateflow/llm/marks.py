"""Marks for a set of hashes: one bit each in a table of fixed size, which every task can hold.

A hash outside the set may share a bit with one inside, so a mark only tells which rows need a closer look.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the table, 8 MB whatever the number of hashes.
MARK_BITS = 26
SLICE = 1 << 16


def _slice(rows: pd.DataFrame) -> pd.DataFrame:
    marks = np.zeros(SLICE, np.uint8)
    marks[rows["byte"].to_numpy() % SLICE] = rows["bits"].to_numpy()
    return pd.DataFrame({"slice": [int(rows["byte"].iloc[0]) // SLICE], "marks": [marks.tobytes()]})


def mark_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The marks of a column of longs; they reach the Spark driver in slices."""
    bit = F.col(column).bitwiseAND((1 << MARK_BITS) - 1)
    one = F.array(*[F.lit(1 << i) for i in range(8)])[bit.bitwiseAND(7).cast("int")]
    by_byte = (hashes.groupBy(F.shiftright(bit, 3).cast("int").alias("byte")).agg(F.bit_or(one).cast("short").alias("bits")))
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for row in by_byte.groupBy(F.floor(F.col("byte") / SLICE)).applyInPandas(_slice, "slice int, marks binary").toLocalIterator():
        marks[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["marks"], np.uint8)
    return marks


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash has its mark."""
    bit = hashes & np.uint64((1 << MARK_BITS) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
