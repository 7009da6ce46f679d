"""Basket segmentation: cluster invoices by the products they contain."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.operators.clustering import repartition_for_training
from tillroll.settings import ClusteringSettings
from tillroll.workspace import checkpoint_with_metrics

# Products are hashed into this many features, which bounds the model size for any catalogue.
NUM_FEATURES = 1 << 17


def cluster_baskets(
    cleaned: DataFrame,
    settings: ClusteringSettings = ClusteringSettings(),
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Return ``basket_value``, ``stock_codes`` and ``cluster`` for each invoice with a product.

    All products are used as features. IDF weighting keeps best sellers from dominating the
    clusters, and normalising to unit length does the same for basket size. ``silhouette`` is the
    same on all rows, and is null if there is only one cluster.
    """
    baskets, metrics = checkpoint_with_metrics(
        cleaned.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(
            *named_columns(
                basket_value="sum(total_amount)",
                stock_codes="sort_array(collect_set(stock_code))",
            )
        )
        .filter("size(stock_codes) > 0"),
        baskets="count(*)",
    )
    if not metrics["baskets"]:
        return baskets.select(
            "*", *named_columns(cluster="0", silhouette="double(NULL)")
        )
    stages = [
        HashingTF(
            numFeatures=num_features,
            binary=True,
            inputCol="stock_codes",
            outputCol="held",
        ),
        IDF(inputCol="held", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(
            k=settings.clusters,
            maxIter=settings.max_iterations,
            seed=settings.seed,
            predictionCol="cluster",
        ),
    ]
    training_data = repartition_for_training(baskets, "invoice_no", metrics["baskets"])
    model = Pipeline(stages=stages).fit(training_data)
    clustered = model.transform(training_data)
    silhouette = None
    if sum(map(bool, model.stages[-1].summary.clusterSizes)) > 1:
        silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(clustered)
    silhouette_column = F.lit(silhouette).cast("double").alias("silhouette")
    return clustered.select(*baskets.columns, "cluster", silhouette_column)


def describe_basket_clusters(baskets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each cluster's basket count, mean basket value and ``top_n`` most frequent products."""
    rank = "row_number() OVER (PARTITION BY cluster ORDER BY count DESC, code)"
    top_products = (
        baskets.select("cluster", *named_columns(code="explode(stock_codes)"))
        .groupBy("cluster", "code")
        .count()
        .withColumn("place", F.expr(rank))
        .filter(f"place <= {top_n:d}")
        .groupBy("cluster")
        .agg(
            *named_columns(
                typical_products="sort_array(collect_list(struct(place, code))).code"
            )
        )
    )
    cluster_stats = baskets.groupBy("cluster", "silhouette").agg(
        *named_columns(basket_count="count(*)", avg_basket_value="avg(basket_value)")
    )
    return cluster_stats.join(top_products, "cluster").select(
        "cluster",
        "basket_count",
        "avg_basket_value",
        "typical_products",
        *named_columns(basket_share="basket_count / sum(basket_count) OVER ()"),
        "silhouette",
    )
