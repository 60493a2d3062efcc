"""Correlation and least squares on ordinary and constant columns."""

import math

import numpy as np
import pytest

from kibble.operators.stats import least_squares, pearson


def test_constant_columns_give_nan(spark):
    # 147 equal values in three partitions leave a rounding residue in the merged variance
    table = spark.range(147, numPartitions=3).selectExpr("1.1D AS rating", "cast(id % 13 as double) AS units")
    assert math.isnan(pearson(table, "rating", "units").first().r)
    assert math.isnan(pearson(table, "units", "rating").first().r)
    assert math.isnan(least_squares(table, "rating", "units").first().slope)


def test_fit_of_ordinary_values(spark):
    rng = np.random.default_rng(1)
    x = rng.random(50)
    y = 3 * x + rng.random(50)
    rows = [*zip(x.tolist(), y.tolist()), (None, 1.0), (1.0, None)]
    table = spark.createDataFrame(rows, "x double, y double").repartition(4)
    slope, intercept = np.polyfit(x, y, 1)
    fit = least_squares(table, "x", "y").first()
    assert pearson(table, "x", "y").first().r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert (fit.n, fit.slope, fit.intercept) == (50, pytest.approx(slope), pytest.approx(intercept))
