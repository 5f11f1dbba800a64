"""K-means for sparse profiles with any number of features.

Profiles are rows of `item`, `feature` and `weight`, and the centroids are also a DataFrame, so
neither has to fit on one machine. MLlib clusters a low-dimensional random projection of the
profiles, and Lloyd's algorithm can then refine the result in the full feature space.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.session import cached

_PROJECTED_DIMENSIONS = 256
_SEED = 7


def approximate_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each `item` a zero-based `cluster` by running k-means on its hashed features."""
    feature_hash = F.xxhash64("feature")
    signed_weight = F.when(feature_hash < 0, -F.col("weight")).otherwise(
        F.col("weight")
    )
    # Rounded sums and a fixed row order make the result independent of the input partitioning.
    num_partitions = profiles.sparkSession.sparkContext.defaultParallelism
    vectors = (
        profiles.groupBy(
            "item",
            F.pmod(feature_hash, F.lit(_PROJECTED_DIMENSIONS)).alias("dimension"),
        )
        .agg(F.round(F.sum(signed_weight), 9).alias("sum"))
        .repartition(num_partitions, "item")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "sum"))).alias("sums"))
        .select(
            "item",
            array_to_vector(_to_dense_coordinates(F.col("sums"))).alias("features"),
        )
        .sortWithinPartitions("item")
    )
    with cached(vectors):
        if num_clusters < 2 or not vectors.count():
            return materialize(vectors.select("item", F.lit(0).alias("cluster")))
        # The block solver fails if there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters, seed=_SEED, predictionCol="cluster", solver="row"
        ).fit(vectors)
        return materialize(model.transform(vectors).select("item", "cluster"))


def k_means(
    profiles: DataFrame, num_clusters: int, tolerance: float = 0.01
) -> DataFrame:
    """Return each `item`'s `cluster` and exact squared `distance` from its centroid.

    Stops once the fraction of items closer to another centroid is at most `tolerance`.
    `profiles` is read several times, so it should be materialized.
    """
    labels = approximate_clusters(profiles, num_clusters)
    while True:
        # The epsilon keeps floating-point noise from moving an item between equidistant centroids.
        should_reassign = F.col("nearest.distance") < F.col("distance") - 1e-12
        assignments, metrics = materialize_with_metrics(
            _with_distances(profiles, labels),
            items=F.count("*"),
            unsettled=F.count_if(should_reassign),
        )
        if metrics["unsettled"] <= tolerance * metrics["items"]:
            return assignments.drop("nearest")
        cluster = F.when(should_reassign, F.col("nearest.cluster")).otherwise(
            F.col("cluster")
        )
        labels = assignments.select("item", cluster.alias("cluster"))


def _to_dense_coordinates(entries: Column) -> Column:
    """Convert a projection's sorted sparse (`dimension`, `sum`) entries to a dense array."""

    def zeros(length: Column) -> Column:
        return F.array_repeat(F.lit(0.0), length.cast("int"))

    def pad_entry(entry: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get(entries, index - 1)["dimension"] + 1, F.lit(0))
        return F.concat(zeros(entry["dimension"] - gap_start), F.array(entry["sum"]))

    num_trailing_zeros = (
        _PROJECTED_DIMENSIONS - 1 - F.element_at(entries, -1)["dimension"]
    )
    return F.concat(
        F.flatten(F.transform(entries, pad_entry)), zeros(num_trailing_zeros)
    )


def _with_distances(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each item's squared `distance` to its assigned centroid, and its `nearest` centroid."""
    sizes = dict(labels.groupBy("cluster").count().collect()) or {0: 1}
    centroid_columns = {cluster: f"mean_{cluster}" for cluster in sorted(sizes)}
    labelled = profiles.join(labels, "item")
    weight = F.col("weight")
    centroids, squared_norms = materialize_with_metrics(
        labelled.groupBy("feature").agg(
            *(
                (F.sum(weight * (F.col("cluster") == c).cast("int")) / sizes[c]).alias(
                    name
                )
                for c, name in centroid_columns.items()
            )
        ),
        **{
            name: F.sum(F.col(name) * F.col(name)) for name in centroid_columns.values()
        },
    )
    centroid_distances = [
        F.struct(
            F.greatest(
                F.sum(weight * (weight - 2 * F.col(name)))
                + (squared_norms[name] or 0.0),
                F.lit(0.0),
            ).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, name in centroid_columns.items()
    ]
    assigned = F.filter("to_means", lambda entry: entry["cluster"] == F.col("cluster"))[
        0
    ]
    return (
        labelled.join(centroids, "feature")
        .groupBy("item", "cluster")
        .agg(F.array(*centroid_distances).alias("to_means"))
        .select(
            "item",
            "cluster",
            assigned["distance"].alias("distance"),
            F.array_min("to_means").alias("nearest"),
        )
    )
