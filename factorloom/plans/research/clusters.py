"""Stock clustering by factor profile, as a data-driven alternative to manually defined styles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, transform, xxhash64, zip_with

from factorloom.functions.numeric import without_noise
from factorloom.functions.vectors import from_matrix, total
from factorloom.operators.bounded import collect_bounded, create_local_dataframe
from factorloom.operators.reuse import materialize
from factorloom.plans.factors.panel import PanelSource
from factorloom.plans.factors.scaling import ScaledPanel
from factorloom.plans.market.bars import Market
from factorloom.plans.models.dataset import SplitPeriods

_MAX_ITERATIONS = 100
_MAX_STARTS = 10


def compute_stock_profiles(panel: ScaledPanel) -> DataFrame:
    """Return each stock's mean factor vector (``profile``) and sample size (``day_count``).

    Spark averages vectors with a sort-based aggregation that can spill to disk, so consecutive
    rows of the same stock are pre-aggregated into one vector.
    """
    scale = panel.scale

    def compute_partial_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["trade_code"], run_end_type=pa.int64())
            run_ends = runs.run_ends.to_numpy()
            run_lengths = np.diff(run_ends, prepend=0)
            sums = np.add.reduceat(
                scale(batch["dt"], batch["factors"]), run_ends - run_lengths
            )
            means = from_matrix(sums / run_lengths[:, np.newaxis])
            yield pa.record_batch(
                {"trade_code": runs.values, "days": run_lengths, "mean": means}
            )

    rows = panel.rows.select("trade_code", "dt", "factors")
    partial_means = rows.mapInArrow(
        compute_partial_means, "trade_code string, days bigint, mean array<double>"
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("mean")), col("days")))
    return partial_means.groupBy("trade_code").agg(
        F.sum("days").alias("day_count"), mean.alias("profile")
    )


def clustered(profiles: DataFrame, cluster_count: int) -> DataFrame:
    """Assign each stock to a cluster and compute its distance to the centroid.

    Clusters are numbered in order of their smallest stock code.
    """
    assignments = materialize(_with_cluster(profiles, cluster_count))
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    summaries = assignments.groupBy("cluster").agg(
        F.min("trade_code").alias("least"), centroid
    )
    sorted_clusters = sorted(
        collect_bounded(summaries, cluster_count, "clusters"), key=lambda row: row.least
    )
    centroids = create_local_dataframe(
        profiles.sparkSession,
        [
            (cluster, cluster_no, mean)
            for cluster_no, (cluster, _, mean) in enumerate(sorted_clusters, start=1)
        ],
        "cluster bigint, cluster_no int, centre array<double>",
    )
    distance = sqrt(
        total(zip_with("profile", "centre", lambda x, c: (x - c) * (x - c)))
    )
    return assignments.join(centroids, "cluster").select(
        "trade_code", "day_count", "cluster_no", distance.alias("distance")
    )


def _with_cluster(profiles: DataFrame, cluster_count: int) -> DataFrame:
    """Run k-means on the distinct profiles, retrying in the rare case of an empty cluster."""
    profiles = profiles.withColumn("point", transform("profile", without_noise))
    features = array_to_vector(col("point"))
    points = materialize(
        profiles.groupBy("point").count().withColumn("features", features)
    )
    if points.count() <= cluster_count:
        return profiles.withColumn("cluster", xxhash64("point"))
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=cluster_count,
            weightCol="count",
            predictionCol="cluster",
            initSteps=2 + seed,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"found no {cluster_count} non-empty clusters in {_MAX_STARTS} starts"
    )


def stock_clusters(
    spark: SparkSession,
    data_dir: str,
    cluster_count: int = 8,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Cluster stocks by their mean scaled factors over the test period."""
    market = Market.read(spark, data_dir).spread_by_stock()
    universe = PanelSource.of_eligible(
        market.bars, market.st_periods, tasks=market.tasks
    )
    with universe.where(periods.is_test()).reused() as source:
        profiles = materialize(compute_stock_profiles(ScaledPanel.fit(source)))
    return clustered(profiles, cluster_count)
