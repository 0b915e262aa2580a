"""What each property of a posting adds to its pay when all others stay the same.

A least-squares fit over all rows. Each task adds up its rows' products; only their
sums, one number for each pair of items, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators.cleaning import FLAG_COLUMNS
from paylens.operators.model import LABEL
from paylens.session import ship_by_value

ship_by_value(__name__)


def _product_sums(cities: list[str], degrees: list[int], flags: tuple[str, ...], label: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for rows in batches:
            city, degree = rows["city_clean"].to_numpy()[:, None] == np.array(cities, object), rows["degree_value"].to_numpy()[:, None] == np.array(degrees)
            x = np.column_stack([np.ones(len(rows)), rows["exp_years"], rows[list(flags)], city, degree, rows[label]]).astype(float)
            total = total + x.T @ x
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    return run


def solve_effects(products: np.ndarray, target: np.ndarray) -> list[float | None]:
    """Least-squares effects from the columns' ``products`` with each other and with the
    ``target``; None where other columns can take an effect's place."""
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    free = values < 1e-10 * len(values)
    kept = vectors[:, ~free]
    effects = kept @ ((kept.T @ (target / scale)) / values[~free]) / scale
    is_open = np.abs(vectors[:, free]).max(axis=1, initial=0) > 1e-6
    return [None if o else float(e) for e, o in zip(effects, is_open, strict=True)]


def pay_effects(training: DataFrame) -> DataFrame:
    """(factor, item, n, effect) for a year of experience and each skill, city and degree of
    the ``training`` rows. ``n`` counts the rows with the item. Effects are in yuan a month
    against the commonest city and the lowest degree, whose own effects are 0."""
    counts = {r["city_clean"]: r["count"] for r in training.groupBy("city_clean").count().collect()}
    cities, degrees = sorted(counts), sorted(r[0] for r in training.select("degree_value").distinct().collect())
    sums = training.select("exp_years", *FLAG_COLUMNS, "city_clean", "degree_value", LABEL).mapInPandas(_product_sums(cities, degrees, FLAG_COLUMNS, LABEL), "i int, j int, total double")
    items = [("experience", "year"), *(("skill", s) for s in vocab.SKILLS), *(("city", c) for c in cities), *(("degree", vocab.DEGREE_LABELS[d]) for d in degrees)]
    products = np.zeros((len(items) + 2, len(items) + 2))
    for i, j, total in sums.groupBy("i", "j").agg(F.sum("total")).collect():
        products[i, j] = total
    bases = {("city", c) for c in sorted(counts, key=lambda c: (-counts[c], c))[:1]} | {("degree", vocab.DEGREE_LABELS[d]) for d in degrees[:1]}
    used = [0, *(k for k, item in enumerate(items, 1) if item not in bases)]
    effects = dict(zip(used, solve_effects(products[np.ix_(used, used)], products[used, -1]), strict=True))
    rows = [(*item, int(products[0, 0] if k == 1 else products[k, k]), effects.get(k, 0.0)) for k, item in enumerate(items, 1)]
    return training.sparkSession.createDataFrame(rows, "factor string, item string, n bigint, effect double")
