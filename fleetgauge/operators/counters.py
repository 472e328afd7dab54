"""Parse and score JSON messages from hired vehicles, which send on-board event counters instead of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, when
from pyspark.sql.types import VariantType

from fleetgauge import schemas
from fleetgauge.functions.text import is_json_object, json_string
from fleetgauge.operators.cleaning import select_once
from fleetgauge.operators.scoring import with_scores
from fleetgauge.rules import COUNT_COLUMNS, DEFAULT_WEIGHTS, Weights

_COUNTS_SCHEMA = schemas.columns(schemas.EVENT_COUNTS, Total_Records=schemas.LONG)
# A string field would accept a number or an object as an ID; a variant preserves the JSON type. It is parsed
# separately from the counts, because a variant that fails partway leaves the parser positioned inside its object.
_ID_SCHEMA = schemas.columns(VehicleID=VariantType())


def validate_counters(messages: DataFrame) -> DataFrame:
    """Parse each message's top-level fields. A field of the wrong JSON type becomes null without affecting others.

    A message that is not a JSON object gets a `Reason` and keeps its `Original` row.
    """
    parsed = select_once(
        messages,
        "message_id",
        struct("*").alias("Original"),
        is_json_object(col("body")).alias("is_object"),
        json_string(from_json("body", _ID_SCHEMA)["VehicleID"]).alias("id_string"),
        from_json(
            "body", schemas.columns(_COUNTS_SCHEMA, VehicleID=schemas.TEXT)
        ).alias("document"),
    )
    document = col("document")
    is_malformed = ~col("is_object")
    return parsed.select(
        "message_id",
        when(col("id_string") == document["VehicleID"], col("id_string")).alias(
            "VehicleID"
        ),
        *[document[name].alias(name) for name in (*COUNT_COLUMNS, "Total_Records")],
        when(is_malformed, "Not_An_Object").alias("Reason"),
        when(is_malformed, col("Original")).alias("Original"),
    )


def score_counters(
    messages: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the safety score for each well-formed message with a non-empty vehicle ID."""
    valid_messages = validate_counters(messages).filter(
        col("Reason").isNull() & (col("VehicleID") != "")
    )
    return with_scores(valid_messages, weights).select(
        "message_id", "VehicleID", "Records", "Safety_Score"
    )
