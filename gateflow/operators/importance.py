"""How much a fitted model relies on each feature: its error after that feature's values alone changed places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.operators.boosting import ERROR_UNIT, Model
from gateflow.operators.lanes import seeded_order


def shuffled_values(rows: DataFrame, features: list[str], keys: list[str], seed: int) -> DataFrame:
    """``rows`` with ``shuffled``: for each feature in order, the value that another row lends to this one.

    Rows stand in a seeded random order. Each feature moves along it by a distance of its own, so all features change places in
    one join, and the result doesn't depend on partitions.
    """
    placed = seeded_order(rows, keys, seed)
    n = rows.count()
    moves = np.random.default_rng(seed).integers(1, max(n, 2), len(features)).tolist()
    moved = F.explode(F.array(*[F.struct(F.pmod(F.col("position") + m, F.lit(n)).alias("position"), F.lit(i).alias("feature"),
                                         F.col(c).cast("double").alias("value")) for i, (c, m) in enumerate(zip(features, moves))]))
    lent = (placed.select(moved.alias("m")).groupBy("m.position")
            .agg(F.sort_array(F.collect_list(F.struct("m.feature", "m.value"))).alias("lent"))
            .select("position", F.transform("lent", lambda x: x["value"]).alias("shuffled")))
    return placed.join(lent, "position")


def permutation_errors(rows: DataFrame, model: Model, features: list[str], label: str, keys: list[str], seed: int) -> DataFrame:
    """(feature, valid_mae, shuffled_mae): mean absolute error of ``model`` on ``rows`` as they are, and with one feature shuffled."""
    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, bins = len(batch), model.bins
            lent = bins.codes(pd.DataFrame(np.stack(batch["shuffled"]).astype(float), columns=features))
            # The rows as they are, then once more for each feature: the model's trees are walked once for all of them.
            every = np.tile(bins.codes(batch), len(features) + 1)
            for i, c in enumerate(features, 1):
                f = bins.features.index(c)
                every[f, i * n:(i + 1) * n] = lent[f]
            wrong = np.abs(model.counts_by_bins(every).reshape(-1, n) - batch[label].to_numpy())
            # Whole units add up to the same sum in any order.
            plain, *shuffled = np.rint(wrong * ERROR_UNIT).sum(axis=1).astype(int).tolist()
            yield pd.DataFrame({"feature": features, "n": n, "plain": plain, "shuffled": shuffled})

    found = (shuffled_values(rows.select(*dict.fromkeys([*keys, *features, label])), features, keys, seed)
             .select(*dict.fromkeys([*features, label]), "shuffled").mapInPandas(errors, "feature string, n long, plain long, shuffled long"))
    return found.groupBy("feature").agg((F.sum("plain") / ERROR_UNIT / F.sum("n")).alias("valid_mae"),
                                        (F.sum("shuffled") / ERROR_UNIT / F.sum("n")).alias("shuffled_mae"))
