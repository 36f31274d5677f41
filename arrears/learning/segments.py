"""Debtor segmentation by debt count, total balance and mean debt age."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit

from arrears.parallel import map_concurrently
from arrears.plans.warehouse import Warehouse
from arrears.sources.scratch import materialize, materialize_with_count

_FEATURES = {
    "how_many": "ln(debts)",
    "how_large": "log1p(balance)",
    "how_old": "least(greatest(mean_age, 0), 50)",
}
_CELLS_PER_STDDEV = 8
_NUM_INITIALIZATIONS = 4


def _standardize_features(debtors: DataFrame) -> DataFrame:
    """Add the features, scaled to zero mean and unit variance. Constant features are set to 0."""
    moments = debtors.selectExpr(
        *(
            f"(avg({expr}), stddev_pop({expr})) AS {feature}"
            for feature, expr in _FEATURES.items()
        )
    ).first()
    return debtors.withColumns(
        {
            feature: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
            for (feature, expr), (mean, stddev) in zip(_FEATURES.items(), moments)
        }
    )


def segment_debtors(wh: Warehouse, as_of_year: int, num_segments: int = 5) -> DataFrame:
    """Assign each linked debtor a k-means ``segment``, numbered by ascending centroid balance.

    Centroids are fitted to the weighted cells of a fine grid, so the cost of iterations and
    restarts is independent of the debtor count. Each debtor is assigned to the nearest centroid.
    """
    totals = wh.per_debtor(
        debts=count("*"),
        balance=F.sum("valor_saldo"),
        mean_age=F.expr(f"avg({as_of_year:d}L - ano_inscricao)"),
    )
    debtors = materialize(totals.select("id_devedor", "debts", "balance", "mean_age"))
    standardized = _standardize_features(debtors)
    cells, cell_count = materialize_with_count(
        standardized.groupBy(
            *(floor(col(feature) * _CELLS_PER_STDDEV) for feature in _FEATURES)
        )
        .agg(
            *(avg(feature).alias(feature) for feature in _FEATURES),
            count("*").alias("weight"),
        )
        .select(*_FEATURES, "weight")
        .repartition(1)
        .sortWithinPartitions(*_FEATURES)
    )
    if cell_count < 2:
        return debtors.withColumn("segment", lit(1))

    training = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(cells)

    def fit_kmeans(seed: int) -> KMeansModel:
        # On small inputs, the default k-means|| init can find fewer than k centroids and fail.
        init_mode = "k-means||" if cell_count >= 20 * num_segments else "random"
        kmeans = KMeans(
            k=min(num_segments, cell_count), initMode=init_mode, seed=seed, tol=0.01
        )
        return kmeans.setWeightCol("weight").fit(training)

    models = map_concurrently(
        debtors.sparkSession, fit_kmeans, range(_NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (
            dict(zip(_FEATURES, centroid.tolist()))
            for centroid in best_model.clusterCenters()
        ),
        key=lambda centroid: centroid["how_large"],
    )
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - ({value}D), 2)" for feature, value in centroid.items()
        )
        for centroid in centroids
    )
    return standardized.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        *debtors.columns,
        "int(array_position(distances, array_min(distances))) AS segment",
    )
