"""K-means consumer segmentation based on income, household and spend features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import cast_money_total, total
from starmart.operators.tables import union_by_name
from starmart.reports.buyers import filter_consumer_lines
from starmart.sources.scratch import checkpointed

FEATURES = {
    "income": "double(YearlyIncome)",
    "children": "double(TotalChildren)",
    "cars": "double(NumberCarsOwned)",
    "log_spend": "log1p(greatest(revenue, 0))",
}


def segment_customers(
    sales: DataFrame, accounts: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return every consumer account with its `revenue`, `FEATURES` and k-means `segment`.

    Features are scaled to unit variance. Accounts with a missing feature get a null segment. Segments
    are numbered from 0 in ascending order of income so that their IDs are comparable across runs.
    """
    spend = (
        filter_consumer_lines(sales)
        .groupBy("ClienteKey")
        .agg(total("Receita").alias("revenue"))
    )
    customers = checkpointed(
        accounts.withColumnRenamed("CustomerKey", "ClienteKey")
        .join(spend, "ClienteKey", "left")
        .withColumn("revenue", cast_money_total("coalesce(revenue, 0)"))
        .selectExpr(
            "ClienteKey",
            "revenue",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    complete = customers.filter(is_complete)
    # MLlib fails if k exceeds the number of distinct points.
    num_segments = complete.select(*FEATURES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return customers.selectExpr("*", f"if({is_complete}, 0, NULL) AS segment")

    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(withMean=True, inputCol="unscaled", outputCol="features"),
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.003),
    ]
    model = Pipeline(stages=stages).fit(complete)
    centroids = [centroid.tolist() for centroid in model.stages[-1].clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segmented = model.transform(complete).select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segment")
    )
    return union_by_name([segmented, customers.filter(f"NOT ({is_complete})")])


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the customer count and feature means for each segment."""
    means = (F.expr(f"avg({name}) AS {name}") for name in FEATURES)
    return (
        segmented.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(F.expr("count(*) AS customers"), *means)
    )
