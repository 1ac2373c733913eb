"""Daily cross products are aggregated from vectors without exploding to one row per factor."""

from datetime import date

import numpy as np
import pytest

from factorloom.operators.bounded import create_local_dataframe
from factorloom.operators.day_statistics import compute_daily_cross_products


def test_cross_products_skip_nulls_and_are_zero_for_constants(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    x, y = np.random.default_rng(0).normal(1e6, size=(2, 100))
    rows = [
        (
            date(2025, 1, 6),
            [x[i], 1e6 / 3 if i % 2 else i, None],
            [y[i] if i % 2 else None],
        )
        for i in range(100)
    ]
    df = create_local_dataframe(
        spark, rows, "dt date, vector array<double>, targets array<double>"
    )
    varying, constant, all_null = (
        compute_daily_cross_products(df.repartition(3), 3).orderBy("slot").collect()
    )
    (xx, xy), (_, yy) = 49 * np.cov(x[1::2], y[1::2])
    assert varying[-4:] == pytest.approx((50, xx, xy, yy))
    assert (constant["count"], constant.xx, constant.xy, all_null["count"]) == (
        50,
        0,
        0,
        0,
    )
