"""Models that impute missing catalogue values, and emission clusters to compare with the declared energy types.

Every fifth vehicle is held out of training, so each set of predictions includes a test split for evaluation.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, get, lit, when
from pyspark.sql.types import DoubleType

from tamis.functions.conditions import any_null, flag_members
from tamis.functions.numbers import or_zero
from tamis.operators.aggregates import frequent_values
from tamis.operators.clustering import k_means
from tamis.operators.columns import get_column_names_by_type
from tamis.plans.vehicles.cleaning import SCORE, measured
from tamis.runtime import cached

# Specifications declared by the manufacturer before the vehicle is tested.
SPECIFICATION_FEATURES = [
    "conso_vitesse_mixte_min",
    "conso_vitesse_mixte_max",
    "co2_vitesse_mixte_min",
    "co2_vitesse_mixte_max",
    "cylindree",
    "puissance_fiscale",
    "puissance_maximale",
    "poids_a_vide",
]
_HOLDOUT_MODULUS = 5


def _assign_split(is_labelled: Column) -> Column:
    is_held_out = col("vehicle_id") % _HOLDOUT_MODULUS == 0
    return when(~is_labelled, "unlabelled").when(is_held_out, "test").otherwise("train")


def predict_co2(vehicles: DataFrame) -> DataFrame:
    """Predict each measured vehicle's CO2 test result from its specifications, returning ``actual`` and ``predicted``.

    Fits a ridge regression in one pass using the normal equations. Light regularisation is needed because consumption
    and declared CO2 are nearly collinear. Missing features are imputed with the training mean.
    """
    df = measured(vehicles).withColumnRenamed("essai_co2_type_1", "actual")
    df = df.withColumn("split_name", _assign_split(col("actual").isNotNull()))
    train_df = df.filter(col("split_name") == "train")
    label_mean, label_has_variance, *feature_means = train_df.agg(
        avg("actual"),
        F.min("actual") < F.max("actual"),
        *(or_zero(avg(name)) for name in SPECIFICATION_FEATURES),
    ).first()
    prediction = lit(label_mean).cast("double")
    if label_has_variance:
        features = [
            or_zero(col(name) - mean)
            for name, mean in zip(SPECIFICATION_FEATURES, feature_means)
        ]
        train_features_df = train_df.select(
            "actual", array_to_vector(array(*features)).alias("features")
        )
        model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-3).fit(
            train_features_df
        )
        prediction = model.intercept + sum(
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
    return df.select(
        "vehicle_id", "split_name", "actual", prediction.alias("predicted")
    )


def predict_energy(vehicles: DataFrame, known_share: float = 0.01) -> DataFrame:
    """Predict each vehicle's energy type from its numeric columns, to suggest one where it is missing or misspelt.

    Only energy types covering at least ``known_share`` of the vehicles are used as classes. Missingness is the
    strongest signal (a petrol car has no electric range), so the decision tree gets both values and null indicators.
    """
    classes = frequent_values(vehicles, "energie", known_share)
    numeric_cols = get_column_names_by_type(vehicles, DoubleType)
    features = [
        *(col(name).isNull().cast("double") for name in numeric_cols),
        *map(or_zero, numeric_cols),
    ]
    features_df = vehicles.select(
        "vehicle_id",
        "energie",
        _assign_split(flag_members("energie", classes)).alias("split_name"),
        array_to_vector(array(*features)).alias("features"),
    )
    label = array_position(lit(classes).cast("array<string>"), col("energie")) - 1.0
    with cached(
        features_df.filter(col("split_name") == "train").select(
            label.alias("label"), "features"
        )
    ) as train_df:
        if not train_df.count():
            return features_df.drop("features").withColumn(
                "predicted_energie", lit(None).cast("string")
            )
        model = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=5, seed=0).fit(
            train_df
        )
    prediction = get(lit(classes), col("prediction").cast("int")).alias(
        "predicted_energie"
    )
    return model.transform(features_df).select(
        "vehicle_id", "energie", "split_name", prediction
    )


def cluster_by_emissions(scored_vehicles: DataFrame, k: int = 4) -> DataFrame:
    """Assign cleaned vehicles to ``k`` k-means clusters on score and NOx, numbered by ascending mean score."""
    feature_cols = ["score", "essai_nox"]
    features_df = scored_vehicles.withColumnRenamed(SCORE, "score").select(
        "vehicle_id", "energie", *feature_cols
    )
    features_df = features_df.filter(~any_null(feature_cols))
    return features_df.withColumn("cluster_no", k_means(features_df, feature_cols, k))
