"""Headed CSV files bound to a declared schema by column name.

Spark's CSV reader binds a declared schema by position, and its header check
compares names position by position, so a file whose columns come in another
order would be rejected or, worse, silently mis-bound.  This reader takes the
column names from the header, checks that every declared column is present
(naming the missing ones), reads every field as text and casts by name.
Every file must share the first file's header; Spark verifies each file's
header against it while reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from ..operators.cleaning import MissingColumnsError

# Text written for NULL, so that an empty text value stays an empty string.
NULL_TOKEN = "\\N"
# Timestamps with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_options(null_token: str = NULL_TOKEN, timestamp_format: str = TIMESTAMP_FORMAT) -> dict[str, str]:
    """Options that round-trip text exactly: no trimming, explicit NULL token, microsecond timestamps."""
    return {
        "header": "true",
        "nullValue": null_token,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": timestamp_format,
        "encoding": "UTF-8",
    }


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType | str, null_token: str = NULL_TOKEN,
                       timestamp_format: str = TIMESTAMP_FORMAT, line_breaks: bool = False) -> DataFrame:
    """Read headed CSV under ``schema``, binding columns by header name; never infers types.

    Large files are read in parallel pieces.  Files with line breaks inside
    quoted fields need ``line_breaks``, which makes each file one task.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    options = csv_options(null_token, timestamp_format) | {"multiLine": str(line_breaks).lower()}
    header = spark.read.options(**options).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise MissingColumnsError(f"CSV header lacks declared columns: {', '.join(missing)}")
    as_text = StructType.fromDDL(", ".join(f"`{h}` string" for h in header))
    raw = spark.read.options(**options).option("enforceSchema", "false").schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            cols.append(F.to_timestamp(c, timestamp_format).alias(f.name))
        elif f.dataType.simpleString() == "string":
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, null_token: str = NULL_TOKEN,
              timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Write headed CSV that ``read_csv_by_header`` reads back exactly."""
    df.write.mode("overwrite").options(**csv_options(null_token, timestamp_format)).csv(path)
