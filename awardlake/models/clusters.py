"""Cluster birth countries by the distribution of their laureates' prize categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.functions.text import is_non_empty
from awardlake.operators.groups import with_prefix_sums
from awardlake.operators.summaries import TOTAL, count_by_country
from awardlake.sources import scratch
from awardlake.sources.tables import read_table

_MAX_STARTS = 20


def _category_shares(laureates: DataFrame, min_rows: int) -> DataFrame:
    """Compute each country's ``row_count`` and its ``share`` of rows in each category it appears in."""
    counts = count_by_country(laureates.filter(is_non_empty("category")))
    counts = counts.withColumn(
        "row_count", F.sum(TOTAL).over(Window.partitionBy("birth_country"))
    )
    shares = counts.filter(F.col("row_count") >= min_rows).withColumn(
        "share", F.col(TOTAL) / F.col("row_count")
    )
    return scratch.materialize(shares, "country-shares")


def _points(shares: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of category shares for each country."""
    spark = shares.sparkSession
    categories = shares.select(F.lit(0).alias("all"), "category").distinct()
    category_index = with_prefix_sums(
        categories, ["all"], ["category"], {"index": F.lit(1)}
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("index").cast("int").alias("index"), "share"))
    ).alias("entries")
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(categories.count()).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    by_country = shares.join(
        scratch.materialize_lookup_table(category_index, "categories"), "category"
    ).groupBy("birth_country")
    # Spark SQL cannot construct a sparse vector, so write its struct to Parquet and read it back as VectorUDT.
    path = scratch.new_scratch_path(spark, "points")
    by_country.agg(entries).select(
        "birth_country", vector.alias("features")
    ).write.parquet(path)
    return spark.read.schema(
        StructType().add("birth_country", "string").add("features", VectorUDT())
    ).parquet(path)


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each country a ``cluster`` by running k-means to convergence."""
    # Deduplicate the feature vectors so initial centroids are distinct; weighting by count preserves the means.
    distinct_points = points.groupBy("features").agg(
        F.count("*").cast("double").alias("countries")
    )
    distinct_points = scratch.materialize(distinct_points, "distinct-profiles")
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        return points.select("birth_country", F.lit(0).alias("cluster"))

    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            weightCol="countries",
            initMode="random",
            maxIter=10_000,
            tol=1e-12,
            seed=seed,
        ).fit(distinct_points)
        # A run can leave a cluster empty; retrying with another seed usually fixes it.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).select(
                "birth_country", F.col("prediction").alias("cluster")
            )
    raise RuntimeError(f"k-means left a cluster empty in {_MAX_STARTS} starts")


def cluster_by_categories(
    laureates: DataFrame, num_clusters: int = 4, min_rows: int = 10
) -> DataFrame:
    """Return each country's cluster and its distance from the centroid.

    Clusters are numbered by their alphabetically first country, so cluster ids are stable
    across runs.
    """
    shares = _category_shares(laureates, min_rows)
    assignments = scratch.materialize_lookup_table(
        _assign_clusters(_points(shares), num_clusters), "clusters"
    )
    cluster_stats = (
        assignments.groupBy("cluster")
        .agg(F.min("birth_country").alias("first"), F.count("*").alias("size"))
        .collect()
    )
    cluster_order = F.lit(
        [row.cluster for row in sorted(cluster_stats, key=lambda row: row.first)]
    )
    cluster_sizes = F.lit([row.size for row in sorted(cluster_stats)]).cast(
        "array<long>"
    )

    members = shares.join(assignments, "birth_country")
    centroids = members.groupBy("cluster", "category").agg(
        (F.sum("share") / F.get(cluster_sizes, "cluster")).alias("mean")
    )
    centroids = centroids.withColumn(
        "norm", F.sum(F.col("mean") ** 2).over(Window.partitionBy("cluster"))
    )
    # Each category missing from a country adds the centroid's squared mean to the squared distance.
    missing_term = F.greatest(F.first("norm") - F.sum(F.col("mean") ** 2), F.lit(0.0))
    distance = F.sqrt(
        F.sum((F.col("share") - F.col("mean")) ** 2) + missing_term
    ).alias("distance")
    cluster_id = (
        F.array_position(cluster_order.cast("array<int>"), F.col("cluster")) - 1
    ).cast("int")
    joined_df = members.join(
        scratch.materialize_lookup_table(centroids, "centres"), ["cluster", "category"]
    )
    return joined_df.groupBy(
        "birth_country", "row_count", cluster_id.alias("cluster_id")
    ).agg(distance)


def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the birth countries in the ``laureates`` table into four clusters."""
    return cluster_by_categories(read_table(spark, data_dir, "laureates"))
