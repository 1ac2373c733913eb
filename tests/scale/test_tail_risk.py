"""Portfolio losses are summed without shuffling one row per position and day."""

import numpy as np
from pyspark.sql.functions import col

from factorloom.operators import weighted_sums
from factorloom.operators.bounded import create_local_dataframe
from tests.scale.plans import get_max_shuffle_rows


def test_weighted_sums_span_tiles_and_treat_missing_values_as_zero(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(weighted_sums, "_TILE_SERIES", 4)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(10, 64))
    weights = rng.random((40, 12))
    series_df = create_local_dataframe(
        spark, enumerate(values.tolist()), "code int, values array<double>"
    )
    weight_rows = [(*index, weight) for index, weight in np.ndenumerate(weights)]
    weights_df = create_local_dataframe(
        spark, weight_rows, "owner int, code int, weight double"
    )
    sums_df = weighted_sums.weighted_sums(
        weights_df, ["owner"], series_df, "code", col("owner"), 50
    )
    assert get_max_shuffle_rows(sums_df) < 40 * 50 / 4
    expected = np.pad(weights[:, :10] @ values, ((0, 0), (0, 50)))
    actual = dict(sums_df.collect())
    for owner in range(40):
        np.testing.assert_allclose(
            actual[owner], expected[owner, owner : owner + 50], atol=1e-12
        )
