"""Hour-partitioned JSON Lines event folders.

Events are stored as ``<root>/datehour=yyyy-MM-dd-HH/part-*.json``: one JSON
object per line, the hour only in the folder name. ``datehour`` therefore comes
from partition discovery and is never derived from the event's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from consentlens.operators.columns import lowercase_columns

# Schema of a delivered event as the collector writes it.
USER_SCHEMA = StructType(
    [
        StructField("country", StringType(), True),
        StructField("id", StringType(), True),
        StructField("token", StringType(), True),
    ]
)
EVENT_SCHEMA = StructType(
    [
        StructField("id", StringType(), True),
        StructField("datetime", StringType(), True),
        StructField("domain", StringType(), True),
        StructField("type", StringType(), True),
        StructField("user", USER_SCHEMA, True),
        StructField("datehour", StringType(), True),
    ]
)


def read_event_folders(
    spark: SparkSession, root: str, schema: StructType | None = EVENT_SCHEMA
) -> DataFrame:
    """Read every hour folder under ``root`` and lower-case the top-level names.

    With the default explicit schema the input is read once and ``datehour``
    stays a string. ``schema=None`` infers the schema instead, at the cost of an
    extra pass over the input; then keys spelled in several cases (``ID`` and
    ``id``) are rejected by the lower-casing step. With an explicit schema, JSON
    keys match case-sensitively.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return lowercase_columns(reader.json(root))
