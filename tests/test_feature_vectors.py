"""Tests that feature vectors preserve their values and omit per-feature metadata."""

import json

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression

from staylake.plans.models import features
from staylake.plans.models.prices import price_model
from tests.support import listing, create_df, write_tables


def test_training_schema_omits_per_feature_metadata(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_fit = LinearRegression.fit
    schemas = []

    def capture_schema_and_fit(estimator, df):
        if (
            "listing_id" in df.columns
            and not df.where("listing_id = -777001").isEmpty()
        ):
            schemas.append(df.schema.json())
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearRegression, "fit", capture_schema_and_fit)
    rows = [
        listing(
            -777_000 - i, price=f"${20 + i}", amenities=json.dumps([f"amenity {i}"])
        )
        for i in range(200)
    ]
    price_model(session, write_tables(tmp_path, listings=rows), str(tmp_path))
    [schema_json] = schemas
    assert len(schema_json) < 5000


def test_feature_vector_matches_vector_assembler(spark):
    rows = [
        (0.1 + 0.2, 0.0, ["a", "b"]),
        (-1e-300, 2 / 3, []),
        (0.0, 0.0, list("abcdefgh")),
    ]
    df = create_df(spark, "x double, y double, tokens array<string>", rows)
    hashed_df = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=16
    ).transform(df)
    assembled_df = VectorAssembler(
        inputCols=["x", "y", "hashed"], outputCol="all"
    ).transform(hashed_df)
    pairs = assembled_df.select(
        "all", features.feature_vector(["x", "y"], "hashed")
    ).collect()
    assert [list(actual.toArray()) for _, actual in pairs] == [
        list(expected.toArray()) for expected, _ in pairs
    ]
