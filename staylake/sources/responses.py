"""Parsers for stored JSON responses from the point-of-interest (POI) and weather APIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import first_matching_label

# Numeric fields are declared as variants to preserve the original JSON type (3 vs. "3").
POI_SCHEMA = """array<struct<
    xid: string, name: string, rate: variant, kinds: string,
    point: struct<lat: variant, lon: variant>
>>"""
WEATHER_SCHEMA = """struct<weather: array<struct<
    timestamp: string, temperature: variant, precipitation: variant, condition: string
>>>"""

FAILED_OUTCOMES = ("timeout", "http_error", "unreadable")


def read_poi_responses(responses_df: DataFrame) -> DataFrame:
    """Parse POI responses, adding ``outcome`` and ``records``. Non-object entries are null."""
    return _with_records(responses_df, POI_SCHEMA, F.col("_document"))


def read_weather_responses(responses_df: DataFrame) -> DataFrame:
    """Parse weather responses, adding ``outcome`` and ``records``. Non-object entries are null."""
    return _with_records(responses_df, WEATHER_SCHEMA, F.col("_document.weather"))


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the failed or unparseable responses, with their outcome as the ``reason``."""
    # A filter would be pushed below the parsing and re-parse the JSON for each outcome condition.
    reason = F.explode(
        F.when(F.col("outcome").isin(*FAILED_OUTCOMES), F.array("outcome"))
    )
    return parsed_df.withColumn("reason", reason).drop("outcome", "records")


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Other values, including quoted numbers, become null."""
    return F.to_json(value).try_cast("double")


def json_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to int. Other values become null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def _with_records(responses_df: DataFrame, schema: str, records: Column) -> DataFrame:
    # JSON allows duplicate keys. There is no parser option for them, only this session config.
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # The parser ignores trailing text, so wrap the payload in an array followed by a sentinel: its
    # own hash, which it cannot contain. It is well-formed if the sentinel is the second element.
    status = F.col("http_status")
    payload = F.when(status == 200, F.col("payload"))
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), "_seal", F.lit('"]'))
    is_well_formed = F.try_variant_get("_parsed", "$[1]", "string") == F.col("_seal")
    outcomes = {
        "timeout": status.isNull(),
        "http_error": status != 200,
        "unreadable": F.isnull("_document"),
        "ok": F.size(records) > 0,
    }
    return (
        responses_df.withColumn("_seal", F.md5(payload))
        .withColumn("_parsed", F.try_parse_json(wrapped))
        .withColumn(
            "_document",
            F.when(is_well_formed, F.try_variant_get("_parsed", "$[0]", schema)),
        )
        .withColumns(
            {"outcome": first_matching_label(outcomes, "empty"), "records": records}
        )
        .drop("_seal", "_parsed", "_document")
    )
