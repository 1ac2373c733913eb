"""Compare the core operators with brute-force reference implementations."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, col, date_add, desc, lit

from factorloom.functions.calendar import Calendar
from factorloom.functions.vectors import to_matrix
from factorloom.operators.bounded import (
    collect_bounded,
    create_local_dataframe,
    prepare_join_lookup,
)
from factorloom.operators.day_statistics import compute_daily_statistics
from factorloom.operators.dedup import keep_last
from factorloom.operators.moments import moments_by_group
from factorloom.operators.order_statistics import (
    compute_medians,
    select_values_at_ranks,
)
from factorloom.operators.ranking import top_k, with_row_position
from factorloom.operators.rolling import Frame, Rolling, on_batches, with_lags
from factorloom.operators.similarity import (
    Banding,
    find_correlated_pairs,
    find_candidate_pairs,
)
from factorloom.operators.skew import MAX_GROUP_ROWS_SETTING, transform_by_group_size
from tests.compare import assert_close, to_indexed_pandas, collect_sorted_tuples


def test_keep_last_returns_whole_rows_and_groups_null_keys(spark):
    rows = [
        ("a", 1, 5, "x"),
        ("a", 2, None, None),
        (None, 3, 1, "y"),
        (None, 4, 2, "z"),
    ]
    df = create_local_dataframe(
        spark, rows, "key string, version int, n int, text string"
    )
    assert set(collect_sorted_tuples(keep_last(df, ["key"], "version"))) == {
        rows[1],
        rows[3],
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (999, "(skew=true)")]
)
def test_lookup_uses_broadcast_or_skew_join(spark, settings, capsys, limit, join):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = spark.range(30_000).selectExpr("id", "least(id, 999) AS key")
    joined_df = df.join(prepare_join_lookup(df.groupBy("key").count(), limit), "key")
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("offsets", [[], [3], [2, 3, 7, 64, 65, 66, 127, 128, 300]])
def test_calendar_lookups(spark, offsets):
    dates = [date(2025, 1, 1) + timedelta(days=i) for i in range(310)]
    trading_days = [dates[offset] for offset in offsets]
    calendar = Calendar(trading_days)
    result_df = create_local_dataframe(spark, zip(dates), "dt date").select(
        "dt",
        calendar.contains("dt"),
        calendar.day_after("dt"),
        calendar.between("dt", date_add("dt", 5)),
    )
    for day, is_trading_day, next_trading_day, days_in_range in result_df.collect():
        assert is_trading_day == (day in trading_days)
        assert next_trading_day == min(
            (other for other in trading_days if other > day), default=None
        )
        assert days_in_range == [
            other for other in trading_days if 0 <= (other - day).days <= 5
        ]


def _skewness(values):
    centred = values - values.mean()
    return (
        (centred**3).mean() / (centred**2).mean() ** 1.5 if np.ptp(values) else np.nan
    )


@pytest.mark.parametrize("method", [with_lags, on_batches])
def test_rolling_statistics(spark, settings, method):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    keys = np.repeat(range(6), [1, 5, 60, 12, 45, 30])
    data = pd.DataFrame({"key": keys, "at": range(153), "x": 1e6 + rng.random(153)})
    data["y"] = rng.normal(size=153)
    data.loc[30:45, "x"], data.loc[100, "y"] = 1e6 + 0.1, np.nan
    frames = [Frame(3), Frame(6), Frame(12)]
    longest_frame = frames[-1]
    formulas = {
        "sd": longest_frame.sd("x"),
        "skew": longest_frame.skewness("y"),
        "low": longest_frame.min("y"),
        "slope": longest_frame.slope("x", "y"),
        "worst": longest_frame.worst_drawdown("x"),
        "mean": frames[0].mean("y"),
    }
    df = create_local_dataframe(
        spark, data.itertuples(index=False), "key int, at int, x double, y double"
    )
    windowed_df = method.attach(df.replace(np.nan, None), "key", "at", frames, [])
    result = to_indexed_pandas(
        windowed_df.selectExpr("at", *(f"{f} AS {n}" for n, f in formulas.items())),
        "at",
    )

    def apply_rolling(column, func, window_size=12):
        return data.groupby("key")[column].rolling(window_size).apply(func).droplevel(0)

    data["drawdown"] = data.x / apply_rolling("x", np.max) - 1
    assert_close(result["sd"], apply_rolling("x", lambda x: x.std()))
    assert_close(result["skew"], apply_rolling("y", _skewness))
    assert_close(result["low"], apply_rolling("y", np.min))
    assert_close(
        result["slope"], apply_rolling("y", lambda y: y.cov(data.x[y.index]) / y.var())
    )
    assert_close(result["worst"], apply_rolling("drawdown", np.min), 1e-14)
    assert_close(result["mean"], apply_rolling("y", np.mean, 3))
    assert result["sd"][45] == 0


def test_rolling_window_length_must_be_multiple_of_previous():
    with pytest.raises(ValueError, match="multiple"):
        Rolling("key", "at", (5, 12))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k(spark, k):
    df = spark.range(0, 5000, numPartitions=4).withColumn("key", col("id") % 2)
    top_rows = top_k(df, ["key"], [desc("id")], k, "place").collect()
    assert sorted(row.id for row in top_rows) == list(range(5000 - 2 * k, 5000))
    assert all(row.place == (4999 - row.id) // 2 + 1 for row in top_rows)


def test_row_positions_are_consecutive_across_partitions(spark):
    numbered_rows = with_row_position(
        spark.range(1000), [desc("id")], "position"
    ).collect()
    assert [tuple(row) for row in numbered_rows] == [
        (999 - i, i + 1) for i in range(1000)
    ]


def test_order_statistics_handle_heavy_tails_and_ties(spark):
    rng = np.random.default_rng(1)
    groups = {
        "tails": rng.standard_cauchy(30_000) ** 3,
        "ties": np.concatenate([np.zeros(9000), rng.normal(size=9001)]),
        "single": np.array([4.0]),
    }
    values = [(key, value) for key, group in groups.items() for value in group]
    df = create_local_dataframe(spark, values, "key string, x double").repartition(3)
    quantiles_df = select_values_at_ranks(df, ["key"], "x", lambda n: [ceil(n / 10), n])
    assert dict(quantiles_df.collect()) == {
        key: list(np.quantile(group, [0.1, 1], method="inverted_cdf"))
        for key, group in groups.items()
    }
    medians = dict(compute_medians(df, ["key"], "x", "median").collect())
    assert medians == {key: np.median(group) for key, group in groups.items()}


def test_only_oversized_groups_use_distributed_transform(spark, settings):
    settings(MAX_GROUP_ROWS_SETTING, 10)
    df = spark.range(30).selectExpr("least(id div 5, 2) AS key")

    def make_route_tagger(route):
        return lambda subset_df: subset_df.withColumn("route", lit(route))

    routed_df = transform_by_group_size(
        df, ["key"], make_route_tagger("one"), make_route_tagger("many")
    )
    assert collect_sorted_tuples(routed_df.groupBy("key", "route").count()) == [
        (0, "one", 5),
        (1, "one", 5),
        (2, "many", 20),
    ]


def test_moments_merge_and_detect_constant_columns(spark):
    matrix = np.random.default_rng(2).normal(size=(200, 3))
    matrix[:, 2] = 0.1
    df = create_local_dataframe(
        spark, zip([0, 1, 1, 7] * 50, matrix.tolist()), "group int, v array<double>"
    )
    first, second, empty = moments_by_group(
        df, lambda batch: to_matrix(batch["v"]), 3, 3
    )
    merged = first + second
    included_rows = matrix[np.arange(200) % 4 < 3]
    assert (first.count, second.count, empty.count) == (50, 100, 0)
    np.testing.assert_allclose(
        merged.covariance, np.cov(included_rows.T, bias=True), atol=1e-12
    )
    assert np.isnan(merged.correlation[2]).all()


@pytest.mark.parametrize("tile_rows", [8, 1000])
def test_finds_correlated_pairs_in_skewed_buckets(spark, settings, tile_rows):
    settings(MAX_GROUP_ROWS_SETTING, tile_rows)
    rng = np.random.default_rng(3)
    series = rng.normal(size=(90, 50))
    series[:30] += 2.2 * rng.normal(size=50)
    names = [f"s{i:02d}" for i in range(90)]
    exact_corr = np.corrcoef(series)
    pairs = combinations(range(90), 2)
    true_pairs = {
        (names[a], names[b]): exact_corr[a, b]
        for a, b in pairs
        if exact_corr[a, b] >= 0.8
    }
    df = create_local_dataframe(
        spark, zip(names, series.tolist()), "id string, values array<double>"
    )
    actual = to_indexed_pandas(
        find_correlated_pairs(df, 0.8), "id_a", "id_b"
    ).correlation.to_dict()
    assert actual == pytest.approx({pair: true_pairs[pair] for pair in actual})
    assert len(actual) >= 0.98 * len(true_pairs) > 100


def test_band_count_grows_sublinearly_with_series_count():
    small, large = (Banding.for_search(count, 0.8, 0.005) for count in (10**4, 10**7))
    assert small.bits < large.bits
    assert small.bands < large.bands < 15 * small.bands


def test_candidate_search_prunes_most_pairs_with_high_recall(spark):
    rng = np.random.default_rng(4)
    series = rng.normal(size=(600, 240)) + 0.7 * rng.normal(size=240)
    series[300:] = series[:300] + 0.75 * rng.normal(size=(300, 240))
    rows = ((f"{i:03d}", values) for i, values in enumerate(series))
    _, pairs_df = find_candidate_pairs(
        create_local_dataframe(spark, rows, "id string, values array<double>"), 0.8
    )
    candidate_pairs = {(int(a), int(b)) for a, b in pairs_df.collect()}
    true_pairs = set(zip(*np.nonzero(np.triu(np.corrcoef(series) >= 0.8, 1))))
    assert len(candidate_pairs) < 0.005 * 600 * 599 / 2
    assert len(candidate_pairs & true_pairs) >= 0.975 * len(true_pairs) > 250


def test_daily_statistics_merge_batches_and_partitions_without_precision_loss(
    spark, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    days = [date(2025, 1, day) for day in (6, 7, 8)]
    values = np.column_stack(
        [1e9 + rng.normal(size=90), np.full(90, 1e7 / 3), rng.normal(size=90)]
    )
    values[::3, 2] = np.nan
    rows = [
        (days[0], np.where(np.isnan(row), None, row).tolist(), True) for row in values
    ]
    rows += [(days[0], [5.0] * 3, False), (days[0], [5.0] * 3, None)]
    rows += [(days[1], [1.0, None, 2.0], True), (days[2], [1.0] * 3, False)]
    df = create_local_dataframe(
        spark, rows, "dt date, vector array<double>, measured boolean"
    )
    actual_days, means, stddevs = compute_daily_statistics(df.repartition(3), 3)
    assert actual_days.tolist() == days
    assert means[0] == pytest.approx(np.nanmean(values, axis=0), rel=1e-12)
    assert stddevs[0, ::2] == pytest.approx(
        np.nanstd(values, axis=0, ddof=1)[::2], rel=1e-6
    )
    assert stddevs[0, 1] == 0
    assert means[1].tolist() == [1, 0, 2] and np.isnan(stddevs[1:]).all()
    assert [array.shape for array in compute_daily_statistics(df.limit(0), 3)] == [
        (0,),
        (0, 3),
        (0, 3),
    ]
