"""Helpers that the operators share: word patterns, saved tables, samples and expression building."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def freed(batches: Iterator[Any]) -> Iterator[Any]:
    """The batches of a task. Memory that its Python worker has done with goes back to the system after each of them.

    Workers outlive their tasks and share the executor's memory, but would keep what their largest batch once took.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        _trim(0)


def words_of(text: Column) -> Column:
    """The words of a text in order; none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below a run's own work folder and read it back: later steps neither repeat nor lose its work."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones each time: those whose hashed ``key`` falls below a threshold."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < round(share * 1_000_000))
