"""K-means clustering of L2-normalized embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions.similarity import is_valid_vector, length
from tablelore.operators.learning import MAX_ITERATIONS


def cluster_embeddings(
    df: DataFrame,
    id_column: str,
    num_clusters: int = 50,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the rows that have a valid ``embedding``, normalized to unit length.

    Returns the assignments (each row's ``cluster_no`` and ``distance`` to its centroid) and the
    clusters. Each cluster has a ``centre`` (the mean of its members), a ``size``, and ``passes``
    (the iterations run until no centroid moved more than ``tolerance``, up to ``MAX_ITERATIONS``).
    """
    valid_df = df.filter(is_valid_vector(F.col("embedding")))
    vectors_df = valid_df.select(id_column, array_to_vector("embedding").alias("raw"))
    normalizer = Normalizer(inputCol="raw", outputCol="unit")
    vectors_df = checkpoint_to_shared_dir(normalizer.transform(vectors_df).drop("raw"))
    if vectors_df.isEmpty():
        assignments_df = vectors_df.withColumn("cluster_no", F.lit(0))
        num_iterations = 0
    else:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, maxIter=MAX_ITERATIONS, tol=tolerance, seed=seed
        )
        kmeans.setParams(solver="row", featuresCol="unit", predictionCol="cluster_no")
        model = kmeans.fit(vectors_df)
        assignments_df = model.transform(vectors_df)
        num_iterations = model.summary.numIter
    centroids_df = checkpoint_to_shared_dir(
        assignments_df.groupBy("cluster_no").agg(
            vector_to_array(Summarizer.mean(F.col("unit"))).alias("centre"),
            F.count("*").alias("size"),
            F.lit(num_iterations).alias("passes"),
        )
    )
    offset = F.zip_with(vector_to_array("unit"), "centre", lambda x, y: x - y)
    # Safe to broadcast: there is one centroid per cluster, regardless of the input size.
    joined_df = assignments_df.join(F.broadcast(centroids_df), "cluster_no")
    return (
        joined_df.select(id_column, "cluster_no", length(offset).alias("distance")),
        centroids_df,
    )
