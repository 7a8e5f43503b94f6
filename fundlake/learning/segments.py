"""Behavioural segmentation of investors using k-means."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    ln,
    stddev_pop,
    when,
)

from fundlake.analytics.terms import is_redemption, is_sip
from fundlake.functions.exact import exact_sum
from fundlake.functions.numbers import has_variation


def investor_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each investor's transaction count, distinct funds, average amount, and SIP and redemption shares."""
    count = F.count("*")
    return transactions.groupBy("investor_id").agg(
        count.alias("transactions"),
        count_distinct("amfi_code").alias("funds"),
        (exact_sum("amount") / count).alias("avg_amount"),
        (count_if(is_sip()) / count).alias("sip_share"),
        (count_if(is_redemption()) / count).alias("redemption_share"),
    )


def _profile_features() -> list[Column]:
    """Return the clustering features. Counts and amounts are long-tailed, so they are log-transformed."""
    return [
        ln("transactions"),
        ln("funds"),
        ln("avg_amount"),
        col("sip_share"),
        col("redemption_share"),
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Per-feature means and scale factors, and the cluster centres in standardized feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> SegmentModel:
        """Fit on the output of `investor_profiles`, which is scanned several times."""
        means = array(
            *[coalesce(avg(feature), lit(0.0)) for feature in _profile_features()]
        )
        scales = array(
            *[
                when(has_variation(feature), 1 / stddev_pop(feature)).otherwise(0.0)
                for feature in _profile_features()
            ]
        )
        single_cluster_model = cls(
            *profiles.agg(means, scales).first(),
            centres=[[0.0] * len(_profile_features())],
        )
        if not any(single_cluster_model.scales):
            return single_cluster_model
        feature_vectors = profiles.select(
            array_to_vector(array(*single_cluster_model.point())).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(feature_vectors)
        return replace(
            single_cluster_model,
            centres=sorted(centre.tolist() for centre in kmeans_model.clusterCenters()),
        )

    def point(self) -> list[Column]:
        """Return a profile's standardized features."""
        return [
            (feature - mean) * scale
            for feature, mean, scale in zip(
                _profile_features(), self.means, self.scales
            )
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest `segment`, numbered from least to most active. Also works for investors unseen in training."""
        features = self.point()
        distances = array(
            *[
                sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
                for centre in self.centres
            ]
        )
        return profiles.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )
