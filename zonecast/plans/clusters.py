"""Clustering zones by the shape of their 24-hour profiles (Spark ML k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.dense import dense_slots
from zonecast.plans.metrics import METRICS, zone_hour_aggregates

DEFAULT_K = 4


def _shape(arr: str) -> F.Column:
    """Standardise a 24-slot profile to zero mean and unit spread; gaps become 0."""
    vals = F.filter(F.col(arr), lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.greatest(n, F.lit(1))
    var = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / F.greatest(n, F.lit(1))
    sd = F.sqrt(var)
    return F.transform(F.col(arr), lambda x: F.when(x.isNull() | (sd == 0), F.lit(0.0)).otherwise((x - mean) / sd))


def zone_profile_features(facts: DataFrame) -> DataFrame:
    """Per zone: 72 standardised hour-of-day values (24 per metric)."""
    agg = zone_hour_aggregates(facts)
    dense = dense_slots(agg, ["code"], "hour", {n: (n, None) for n, _, _ in METRICS})
    shaped = dense.select("code", *[_shape(n).alias(n) for n, _, _ in METRICS])
    return shaped.select("code", F.concat(*[F.col(n) for n, _, _ in METRICS]).alias("shape"))


def zone_profile_clusters(facts: DataFrame, k: int = DEFAULT_K, seed: int = 7) -> DataFrame:
    """Cluster id of each zone and its distance to the cluster centre."""
    feats = zone_profile_features(facts).select("code", array_to_vector("shape").alias("features"), "shape")
    zones = feats.count()
    if zones == 0:
        return feats.select("code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    model = KMeans(k=max(1, min(k, zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(feats)
    dist = F.sqrt(F.aggregate(F.zip_with(F.col("shape"), F.element_at(centres, F.col("cluster") + 1),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select("code", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
