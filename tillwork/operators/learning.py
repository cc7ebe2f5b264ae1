"""Models trained on the full dataset. Only fixed-size aggregates and coefficients are collected to the driver."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize

# A model adds a ``prediction`` column to a DataFrame that has its feature columns.
Model = Callable[[DataFrame], DataFrame]

# Group effects are shrunk toward zero as if each group had this many extra rows with no effect.
_SMOOTHING_ROWS = 3
_NUM_HASHED_FEATURES = 1024
_CONSTANT_TOLERANCE = 1e-12


def fit_additive(
    train_df: DataFrame,
    target: str,
    numeric_columns: Sequence[str],
    coarse: str,
    fine: str,
) -> Model:
    """Fit an intercept per ``coarse`` group, plus a slope per numeric feature, plus an offset per ``fine`` group.

    Slopes are fitted within the coarse groups, and offsets are fitted to the residuals. Group effects stay in
    DataFrames, so there can be any number of groups. Unseen groups and null numeric features have no effect.
    """
    columns = [*numeric_columns, target]
    means = dict(
        zip(
            columns,
            train_df.agg(*(null_to_zero(F.avg(name)) for name in columns)).first(),
        )
    )

    def smoothed_mean(deviation: Column) -> Column:
        return F.sum(deviation) / (F.count(deviation) + _SMOOTHING_ROWS)

    def group_mean(name: str) -> Column:
        return means[name] + null_to_zero(f"_level_{name}")

    effect_exprs = (
        smoothed_mean(F.col(name) - means[name]).alias(f"_level_{name}")
        for name in columns
    )
    coarse_effects = materialize(train_df.groupBy(coarse).agg(*effect_exprs))
    enriched_df = lookup(train_df, coarse_effects, coarse)
    centered = [null_to_zero(F.col(name) - group_mean(name)) for name in columns]
    cross_products = enriched_df.agg(
        *(null_to_zero(F.sum(x * y)) for x in centered[:-1] for y in centered)
    ).first()
    moments = np.reshape(cross_products, (len(numeric_columns), len(columns)))
    slopes = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=None)[0].tolist()
    linear_prediction = sum(
        (slope * feature for slope, feature in zip(slopes, centered)),
        group_mean(target),
    )
    offsets = materialize(
        enriched_df.groupBy(fine).agg(
            smoothed_mean(F.col(target) - linear_prediction).alias("_offset")
        )
    )

    def predict(df: DataFrame) -> DataFrame:
        joined_df = lookup(
            lookup(df, coarse_effects, coarse, "left"),
            offsets,
            fine,
            "left",
            keys_like=df,
        )
        return joined_df.select(
            *df.columns,
            (linear_prediction + null_to_zero("_offset")).alias("prediction"),
        )

    return predict


def fit_logistic(
    train_df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> Model:
    """Fit an L2-regularized logistic regression that predicts the probability of a boolean label.

    Identical rows are first aggregated into weighted rows, so with low-cardinality features the iterations never
    scan the full table.
    """
    weighted_df = train_df.groupBy(
        *numeric_columns,
        *categorical_columns,
        F.col(label).cast("double").alias("label"),
    ).count()
    weighted_df = materialize(weighted_df)
    total, positives = weighted_df.agg(
        null_to_zero(F.sum("count")),
        null_to_zero(F.sum(F.col("count") * F.col("label"))),
    ).first()
    if positives in (0, total):
        return lambda df: df.withColumn(
            "prediction", F.lit((positives + 0.5) / (total + 1))
        )

    stages = [
        FeatureHasher(
            inputCols=list(categorical_columns),
            outputCol="hashed",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*numeric_columns, "hashed"], outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=10 / total,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ),
    ]
    model = Pipeline(stages=stages).fit(weighted_df)
    probability = vector_to_array(F.col("probability"))[1]
    return lambda df: model.transform(df).select(
        *df.columns, probability.alias("prediction")
    )


def cluster(
    df: DataFrame, numeric_columns: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a ``cluster`` column using k-means on standardized features, numbered from 0 in order of the last feature."""
    moments = (
        aggregate(name)
        for aggregate in (F.avg, F.stddev_pop)
        for name in numeric_columns
    )
    total, *stats = df.agg(F.count("*"), *moments).first()
    if not total:
        return df.withColumn("cluster", F.lit(0))
    standardized = (
        (F.col(name) - mean) / stddev if stddev > _CONSTANT_TOLERANCE else F.lit(0.0)
        for name, mean, stddev in zip(
            numeric_columns, stats, stats[len(numeric_columns) :]
        )
    )
    features_df = df.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(k=num_clusters, seed=1, maxIter=20, tol=0.01).fit(features_df)
    cluster_ranks = np.argsort(
        np.argsort([centroid[-1] for centroid in model.clusterCenters()])
    ).tolist()
    return model.transform(features_df).select(
        *df.columns, F.get(F.lit(cluster_ranks), "prediction").alias("cluster")
    )
