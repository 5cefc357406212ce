"""Classifier that predicts the probability of a top rating from amenities alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import amenity_set
from staylake.operators.checkpoints import materialize_and_measure
from staylake.operators.ranking import with_running_totals
from staylake.plans.lake import Lake
from staylake.plans.models.features import ridge_options, split, token_encoder
from staylake.plans.silver.cleaning import is_top_score
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.reports import write_report

RIDGE_PENALTY = 5.0


def classify_top_rated(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a logistic regression on the training set and score all listings.

    Returns the predictions and the ``log_odds`` contribution of each ``amenity`` seen in training.
    With fewer than two training classes, every listing gets the positive rate (0 if no examples).
    """
    is_top_rated = F.col("is_top_rated")
    is_train = F.col("split") == "train"
    dataset, (num_examples, num_positives) = materialize_and_measure(
        listings.select(
            "listing_id",
            F.when(F.isnull("rating_score"), "unrated")
            .otherwise(split())
            .alias("split"),
            is_top_score("rating_score").alias("is_top_rated"),
            amenity_set(F.col("amenities")).alias("amenities"),
        ),
        F.array(F.count_if(is_train), F.count_if(is_train & is_top_rated)),
    )
    output_cols = ["listing_id", "split", "is_top_rated"]
    train = dataset.where(is_train)
    amenities = train.select(F.explode("amenities").alias("amenity")).distinct()
    if num_positives in (0, num_examples):
        probability = F.lit(float(num_positives > 0)).alias("probability")
        return dataset.select(*output_cols, probability), amenities.withColumn(
            "log_odds", F.lit(0.0)
        )

    encode = token_encoder(
        train, "amenities", "features", weights_per_token=48
    ).transform
    model = LogisticRegression(**ridge_options(RIDGE_PENALTY, num_examples)).fit(
        encode(train).withColumn("label", is_top_rated.cast("double"))
    )
    # Score manually: model.transform fails task serialization once a session has observed metrics.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    log_odds = F.aggregate(
        F.unwrap_udt("terms")["values"], F.lit(0.0), lambda acc, x: acc + x
    )
    probability = 1 / (1 + F.exp(-log_odds - model.intercept))
    single_amenities = amenities.withColumn("amenities", F.array("amenity"))
    return (
        scaler.transform(encode(dataset)).select(
            *output_cols, probability.alias("probability")
        ),
        scaler.transform(encode(single_amenities)).select(
            "amenity", log_odds.alias("log_odds")
        ),
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the row count and the exact area under the ROC curve (AUC).

    AUC is the probability that a positive example scores above a negative one; ties count as half.
    """
    is_top_rated = F.col("is_top_rated")
    positives = F.col("top")
    negatives = F.col("other")
    histogram = predictions.groupBy("probability").agg(
        F.count_if(is_top_rated).alias("top"), F.count_if(~is_top_rated).alias("other")
    )
    negative_share_below = F.try_divide(
        F.col("other_before") + negatives / 2, "other_total"
    )
    return with_running_totals(histogram, [], ["probability"], ["other"]).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("test_rows"),
        F.try_divide(F.sum(positives * negative_share_below), F.sum(positives)).alias(
            "area_under_roc"
        ),
    )


def top_rated_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a top rating for every listing, including unrated ones.

    Also writes reports with each amenity's contribution and the ROC AUC on the test set.
    """
    output_root = resolve_output_dir(spark, output_dir)
    predictions, contributions = classify_top_rated(
        Lake(spark, data_dir).latest_listings()
    )
    test_predictions = predictions.where(F.col("split") == "test")
    run_concurrently(
        spark,
        lambda: write_report(
            contributions.orderBy(F.desc("log_odds")),
            output_root,
            "amenity_contributions",
        ),
        lambda: write_report(
            compute_roc_auc(test_predictions), output_root, "top_rated_quality"
        ),
    )
    return predictions
