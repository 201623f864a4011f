"""Iterative proportional fitting (raking) of cell weights, run per group in Pandas.

This module is shipped to Python workers by value, so they need not have the
package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAKE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("margin_error", T.DoubleType()),
    ]
)


def rake_cells(cells: pd.DataFrame, max_iter: int = 1000, tol: float = 1e-9) -> pd.DataFrame:
    """Iterative proportional fitting of one feed-week's cell weights.

    ``cells`` holds one row per (platform, country) cell with the cohort's
    device count ``n``, the population totals ``pop_platform`` and
    ``pop_country`` of the cell's two categories, and the population size
    ``pop_total``. Population mass in categories the cohort does not reach
    is spread proportionally over the categories it does, so both margins
    sum to the population size. Returns the per-device weight of every cell.

    Some margins cannot both be met, as when a platform's only cohort devices
    are in a country with a smaller population. Then ``converged`` is false.
    ``margin_error`` is the largest relative error of a category's weighted
    total.
    """
    total = float(cells["pop_total"].iloc[0])
    counts = cells["n"].to_numpy(dtype=float)
    codes, goals = [], []
    for margin, target in (("platform", "pop_platform"), ("country", "pop_country")):
        code, labels = pd.factorize(cells[margin])
        reached = np.zeros(len(labels))
        reached[code] = cells[target].to_numpy(dtype=float)
        codes.append(code)
        goals.append(reached * (total / reached.sum()))
    weights = np.full(len(cells), total / counts.sum())
    converged, done = False, 0
    for done in range(1, max_iter + 1):
        change = 0.0
        for code, goal in zip(codes, goals):
            weighted = np.bincount(code, weights=counts * weights, minlength=len(goal))
            factor = goal / weighted
            change = max(change, float(np.abs(factor - 1.0).max()))
            weights = weights * factor[code]
        if change < tol:
            converged = True
            break
    out = cells[["src", "dt", "platform", "country"]].copy()
    out["weight"] = weights.astype(float)
    out["iterations"] = done
    out["converged"] = converged
    out["margin_error"] = max(
        float(np.abs(np.bincount(code, weights=counts * weights, minlength=len(goal)) / goal - 1.0).max())
        for code, goal in zip(codes, goals)
    )
    return out
