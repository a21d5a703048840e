"""Cluster devices into segments with similar network health."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from mastwatch.functions.health import NETWORK_MEASURES, means
from mastwatch.ml.features import SEED
from mastwatch.session import materialize

_MEAN_COLUMNS = [f"avg_{measure}" for measure in NETWORK_MEASURES]
# Means of identical readings can differ by rounding error, so treat a standard deviation below this as zero.
_STDDEV_TOLERANCE = 1e-10
_RESTARTS = 5


def device_segments(
    silver: DataFrame, num_segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each device's mean measures and k-means cluster (``segment_no``), weighting all measures equally."""
    devices = materialize(silver.groupBy("device_id").agg(*means(*NETWORK_MEASURES)))
    z_scores = _standard_scores(devices)
    if not z_scores:
        return devices.withColumn("segment_no", lit(0))
    features_df = devices.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=1e-3,
        predictionCol="segment_no",
    )
    for restart in range(_RESTARTS):
        model = kmeans.setSeed(seed + restart).fit(features_df)
        # Poor initialisation can leave a cluster empty even when there are enough distinct feature vectors.
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == devices.select(*z_scores).distinct().count()
        ):
            break
    return model.transform(features_df).drop("features")


def _standard_scores(devices: DataFrame) -> list[Column]:
    """Return a z-score expression for each mean column that varies across devices."""
    stats = devices.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _MEAN_COLUMNS)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEAN_COLUMNS, stats)
        if (stddev or 0) > _STDDEV_TOLERANCE
    ]
