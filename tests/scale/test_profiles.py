"""Stock profiles are averaged without sorting one vector per bar."""

from unittest.mock import patch

import numpy as np

from factorloom.plans.factors.catalogue import FACTOR_NAMES
from factorloom.plans.models.dataset import SplitPeriods, model_panel
from factorloom.plans.research.clusters import compute_stock_profiles
from tests.brute_force import split
from tests.compare import assert_close, to_indexed_pandas


def test_vectors_are_preaggregated_when_stocks_span_batches(market, examples, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    dataframe_cls = type(market.bars)
    group_by_patch = patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    )
    with model_panel(market) as panel, group_by_patch as group_by_spy:
        profiles = to_indexed_pandas(
            compute_stock_profiles(panel.where(SplitPeriods().is_test())), "trade_code"
        )
        assert group_by_spy.call_args.args[0].count() < 2 * len(profiles)
    by_stock = split(examples, "test").groupby("trade_code")
    expected = by_stock[list(FACTOR_NAMES)].mean().loc[profiles.index]
    np.testing.assert_allclose(np.stack(profiles.profile), expected, rtol=0, atol=1e-9)
    assert_close(profiles.day_count, by_stock.size())
