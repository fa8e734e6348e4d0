"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructType

PLAYS = "user_id string, track_id string, play_count bigint"
EXPORTED_PLAYS = f"{PLAYS}, row_no bigint"
GENRE_LINES = "line_no bigint, raw_line string"
GENRE_TAGS = "track_id string, genre string"
FACTORS = "id bigint, features array<float>"
CODES = {"user": "id bigint, user_id string", "track": "id bigint, track_id string"}
MAP_POINTS = "genre string, x double, y double"
SUBMITTED_LISTS = (
    "user_id string, recommender string, "
    "recommendations array<struct<track_id: string, rating: float>>"
)
PLAY_LOG = "event_id bigint, user_id string, track_id string, played_at timestamp, received_at timestamp"

SIDES = ("user", "track")
HOLDOUTS = ("validation", "test")
SPLITS = ("train", *HOLDOUTS)

VECTOR_TYPES = {"array<float>", "array<double>"}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: str, source: str) -> DataFrame:
    """Validate that a DataFrame has the declared columns and types, keeping any extra columns.

    Narrower integer types are upcast to ``bigint``, and vectors may be float or double arrays.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in StructType.fromDDL(schema):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
            continue
        actual = actual_types[field.name].simpleString()
        expected = field.dataType.simpleString()
        if actual == expected or {actual, expected} == VECTOR_TYPES:
            continue
        if isinstance(actual_types[field.name], IntegralType) and isinstance(
            field.dataType, LongType
        ):
            casts[field.name] = F.col(field.name).cast(field.dataType)
        else:
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
