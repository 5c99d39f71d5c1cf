"""Checking scoring requests, whose payload must read ``{"vins": [{"vin": "..."}, ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.payloads import extract_vins

MALFORMED = "malformed"
EMPTY_LIST = "empty_list"
BAD_VIN = "bad_vin"
ACCEPTED = "accepted"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Spark's parser stops after the first value and ignores trailing text. To detect it, each payload is parsed both as an
# object member and as the only element of an array: no trailing text is well-formed in both contexts.
_OBJECT_WRAPPER = ('{"body":', "}")
_ARRAY_WRAPPER = ('{"body":[', "]}")

# Parsing a VIN as a variant preserves its JSON type.
_VARIANT_VINS_SCHEMA = "struct<vins: array<struct<vin: variant>>>"
_STRING_VINS_SCHEMA = "struct<vins: array<struct<vin: string>>>"


def _parse_payload(wrapper: tuple[str, str], body_type: str) -> Column:
    prefix, suffix = map(F.lit, wrapper)
    return F.from_json(
        F.concat(prefix, "payload", suffix),
        f"body {body_type}, error string",
        _STRICT_JSON,
    )


def _as_string(vin: Column) -> Column:
    return F.when(F.schema_of_variant(vin) == "STRING", vin.cast("string"))


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding its ``outcome`` and, if accepted, its ``vins`` in request order.

    The outcome is ``malformed`` unless the payload is exactly one strict JSON object with a ``vins`` array,
    ``empty_list`` if that array is empty, and ``bad_vin`` unless each item is an object with a non-empty string
    ``vin``. Other members are ignored, and duplicate keys resolve to their last value.

    Payloads are parsed by Spark first. Failures fall back to a Python parser, because Spark also fails on deeply
    nested or very long members, and on an invalid value that a later duplicate key overrides.
    """
    parsed_array = F.col("_shape")
    parsed_object = F.col("_items")
    vins = F.col("vins")
    is_parsed = (
        parsed_array["error"].isNull()
        & (F.array_size(parsed_array["body"]) == 1)
        & parsed_object["error"].isNull()
    )
    outcome = (
        F.when(vins.isNull(), MALFORMED)
        .when(F.size(vins) == 0, EMPTY_LIST)
        .when(F.array_contains(vins, "").eqNullSafe(False), ACCEPTED)
        .otherwise(BAD_VIN)
    )
    return (
        requests.withColumn(
            "_shape", _parse_payload(_ARRAY_WRAPPER, f"array<{_STRING_VINS_SCHEMA}>")
        )
        .withColumn("_items", _parse_payload(_OBJECT_WRAPPER, _VARIANT_VINS_SCHEMA))
        .withColumn(
            "vins",
            F.when(
                is_parsed, F.transform(parsed_object["body"]["vins"]["vin"], _as_string)
            ),
        )
        .withColumn(
            "vins",
            F.coalesce(vins, extract_vins(F.when(vins.isNull(), F.col("payload")))),
        )
        .withColumn("outcome", outcome)
        .select(
            *requests.columns,
            "outcome",
            F.when(F.col("outcome") == ACCEPTED, vins).alias("vins"),
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. For streaming input, the IDs are kept in the state store.

    Streaming deduplication has no partial aggregation before the shuffle, so all duplicates of a request would go to
    one task. To avoid that skew, streams are deduplicated within each input partition first.
    """
    if requests.isStreaming:
        salted = requests.withColumn("_salt", F.spark_partition_id())
        requests = salted.dropDuplicates(["request_id", "_salt"]).drop("_salt")
    return requests.dropDuplicates(["request_id"])


def explode_request_items(validated_requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per ``vin``, with a 1-based ``item_no``."""
    items = validated_requests.select(
        "request_id", F.posexplode("vins").alias("place", "vin")
    )
    return items.select("request_id", (F.col("place") + 1).alias("item_no"), "vin")
