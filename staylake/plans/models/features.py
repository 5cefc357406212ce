"""Feature engineering helpers and the train/test split shared by the models."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.city import CITY_CENTRE
from staylake.functions import geo

HOLDOUT_MODULUS = 5

# Capping the number of hash buckets bounds the model size without dropping any tokens.
MAX_HASH_FEATURES = 2**20


def split() -> Column:
    """Assign each listing to "train" or "test" by id, so the split is stable across runs."""
    return F.when(F.col("listing_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")


def centre_km() -> Column:
    """Return a listing's distance from the city centre in kilometres."""
    centre = geo.position(*map(F.lit, CITY_CENTRE))
    return geo.distance_km(geo.position("latitude", "longitude"), centre)


def token_encoder(
    train: DataFrame, input_col: str, output_col: str, weights_per_token: int
) -> HashingTF:
    """Build a feature hasher that encodes token sets as binary sparse vectors with no vocabulary.

    About one token in ``weights_per_token`` has a hash collision; higher values slow training.
    """
    num_tokens = (
        train.select(F.explode(input_col))
        .agg(F.approx_count_distinct("col"))
        .first()[0]
    )
    num_features = min(
        2 ** (weights_per_token * num_tokens).bit_length(), MAX_HASH_FEATURES
    )
    return HashingTF(
        inputCol=input_col, outputCol=output_col, binary=True, numFeatures=num_features
    )


def feature_vector(numeric_cols: Sequence[str], sparse_vector_col: str) -> Column:
    """Concatenate non-null numeric columns and a sparse vector into one sparse feature vector.

    ``VectorAssembler`` produces the same values, but also attaches metadata naming up to a million
    features, which every task must deserialize in every training iteration.
    """
    sparse = F.unwrap_udt(sparse_vector_col)
    offset = len(numeric_cols)
    shifted_indices = F.transform(sparse["indices"], lambda index: index + offset)
    vector_struct = (
        sparse.withField("size", sparse["size"] + offset)
        .withField("indices", F.concat(F.lit(list(range(offset))), shifted_indices))
        .withField("values", F.concat(F.array(*numeric_cols), sparse["values"]))
    )
    # Spark cannot cast a struct to a vector, so convert it with a lossless JSON round trip.
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def ridge_options(penalty: float, num_examples: int) -> dict:
    """Return estimator parameters that apply the same L2 penalty to every coefficient.

    Spark's default scales the penalty with a feature's variance, which lets rare tokens overfit.
    """
    return {
        "regParam": penalty / num_examples,
        "standardization": False,
        "tol": 1e-4,
        "maxIter": 50,
    }
