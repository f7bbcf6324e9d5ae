"""Coarse k-means clustering of word vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from lexiloom.catalog import SEED
from lexiloom.functions.vectors import squared_distance


def cluster_words(vectors: DataFrame, k: int = 20, seed: int = SEED) -> DataFrame:
    """Return ``(word, cluster_id, cluster_size, squared_distance)`` for at most ``k`` clusters.

    The distance is to the mean of the cluster's final members, not to the last fitted centroid.
    """
    points = vectors.select("word", "vector", array_to_vector("vector").alias("point"))
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", lit(0))
    else:
        # The block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(
            k=k,
            seed=seed,
            solver="row",
            featuresCol="point",
            predictionCol="cluster_id",
        )
        assignments = kmeans.fit(points.select("point")).transform(points)
    cluster_stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(col("point"))).alias("mean"),
    )
    # The cluster stats have at most k rows, so they are safe to broadcast.
    return assignments.join(broadcast(cluster_stats), "cluster_id").select(
        "word",
        "cluster_id",
        "cluster_size",
        squared_distance(col("vector"), col("mean")).alias("squared_distance"),
    )
