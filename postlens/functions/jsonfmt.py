"""JSON encoding of whole posts and decoding of landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 with microseconds and the UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"}


def encode_row(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """One JSON object per row holding every column; NULL fields are written as null."""
    cols = [F.col(c) for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def post_record(df: DataFrame) -> Column:
    """The whole post as JSON: the landed ``raw`` record when kept, else all columns."""
    if "raw" in df.columns:
        return F.coalesce(F.col("raw"), encode_row(df, exclude=("raw",)))
    return encode_row(df)
