"""Regression models for predicting listing prices and estimating price drivers."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.geo import COORDINATES
from staylake.functions.text import amenity_set
from staylake.operators.checkpoints import materialize, materialize_and_measure
from staylake.operators.joins import skew_aware_join
from staylake.operators.regression import fit_least_squares
from staylake.plans.attractions.surroundings import NEARBY_KM, count_places
from staylake.plans.lake import Lake
from staylake.plans.models.features import (
    centre_km,
    feature_vector,
    ridge_options,
    split,
    token_encoder,
)
from staylake.plans.silver.cleaning import MIN_PRICE, is_entire_property
from staylake.session import resolve_output_dir
from staylake.sources.reports import write_report

CATEGORICAL_COLUMNS = ("property_category", "property_subtype", "room_type", "district")
RIDGE_PENALTY = 5.0

# Training prices are winsorized by this fraction in each tail, so that outliers from
# data entry errors do not distort the fit.
CLIP_FRACTION = 0.005
QUANTILE_ERROR = 0.0005


def build_price_features(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Return each listing's split and price, plus non-null ``tokens`` and numeric features."""
    category_tokens = [
        F.concat_ws("=", F.lit(name), name) for name in CATEGORICAL_COLUMNS
    ]
    missing_capacity_token = F.when(F.isnull("accommodates"), "accommodates=")
    tokens = F.concat(
        F.array_compact(F.array(*category_tokens, missing_capacity_token)),
        amenity_set(F.col("amenities")),
    )
    features = materialize(
        listings.select(
            "listing_id",
            split().alias("split"),
            "price",
            *COORDINATES,
            tokens.alias("tokens"),
            F.log(F.greatest("accommodates", F.lit(1))).alias("log_accommodates"),
            F.log(F.greatest("beds", F.lit(1))).alias("log_beds"),
            centre_km().alias("centre_km"),
        )
    )
    locations = features.select(*COORDINATES).distinct()
    return (
        skew_aware_join(
            features,
            count_places(locations, places, NEARBY_KM, COORDINATES),
            COORDINATES,
        )
        .withColumns(
            {"log_pois": F.log1p("pois"), "log_centre_km": F.log1p("centre_km")}
        )
        .drop("pois", *COORDINATES)
    )


def predict_prices(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Fit a ridge regression of the log price on the training set and score all listings.

    ``baseline_price`` is the median training price, used as a benchmark for the model.
    """
    is_train = F.col("split") == "train"
    features, num_examples = materialize_and_measure(
        build_price_features(listings, places), F.count_if(is_train)
    )
    train = features.where(is_train).withColumn("label", F.log("price"))
    probabilities = [CLIP_FRACTION, 0.5, 1 - CLIP_FRACTION]
    quantiles = train.approxQuantile("label", probabilities, QUANTILE_ERROR)
    lower_bound, median, upper_bound = quantiles or [math.log(MIN_PRICE)] * 3
    clipped_label = F.least(F.greatest("label", F.lit(lower_bound)), F.lit(upper_bound))

    if lower_bound < upper_bound:
        numeric_cols = features.drop("listing_id", "split", "price", "tokens").columns
        encode = token_encoder(
            train, "tokens", "token_vector", weights_per_token=8
        ).transform
        vector = feature_vector(numeric_cols, "token_vector").alias("features")
        vectors = materialize(
            encode(features).select("listing_id", "split", "price", vector)
        )
        train_vectors = vectors.where(is_train).withColumn("label", F.log("price"))
        regression = LinearRegression(
            solver="l-bfgs", **ridge_options(RIDGE_PENALTY, num_examples)
        )
        scored = regression.fit(
            train_vectors.withColumn("label", clipped_label)
        ).transform(vectors)
    else:
        scored = features.withColumn("prediction", F.lit(median))
    predicted_price = F.exp("prediction")
    return scored.select(
        "listing_id",
        "split",
        "price",
        predicted_price.alias("predicted_price"),
        (F.col("price") / predicted_price).alias("price_ratio"),
        F.lit(math.exp(median)).alias("baseline_price"),
    )


def evaluate_price_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and the baseline on the test set."""
    return predictions.where(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log("price_ratio"))).alias("model_error"),
        F.avg(F.abs(F.log(F.col("price") / F.col("baseline_price")))).alias(
            "baseline_error"
        ),
    )


def price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict nightly prices from listing and location features to identify mispriced listings."""
    lake = Lake(spark, data_dir)
    predictions = predict_prices(lake.latest_listings(), lake.located_places())
    write_report(
        evaluate_price_predictions(predictions),
        resolve_output_dir(spark, output_dir),
        "price_model_errors",
    )
    return predictions.drop("baseline_price")


def fit_price_coefficients(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Regress the log price on capacity, category, distance to centre and nearby place count."""
    predictors = {
        "log_accommodates": F.log("accommodates"),
        "entire_property": is_entire_property().cast("double"),
        "centre_km": centre_km(),
    }
    valid_listings = listings.where(F.col("accommodates") > 0).withColumns(predictors)
    features = count_places(
        valid_listings, places, NEARBY_KM, ["listing_id", "price", *predictors]
    ).withColumns({"log_pois": F.log1p("pois"), "log_price": F.log("price")})
    coefficients = fit_least_squares(features, "log_price", [*predictors, "log_pois"])
    return coefficients.withColumnRenamed("rows", "listings")


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nearby attractions' price effect, controlling for size, category and centrality."""
    lake = Lake(spark, data_dir)
    return fit_price_coefficients(lake.latest_listings(), lake.located_places())
