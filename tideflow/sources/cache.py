"""Key-to-JSON cache snapshots and their typed read-back.

Each row becomes ``(cache_key, value)`` with ``cache_key = prefix + id`` and
``value`` a JSON object of the row. Timestamps keep their microseconds, so
parsing a value with the table's schema gives back the row exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def export_json(df: DataFrame, prefix: str, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """``cache_key`` and JSON ``value`` per row; ``cols`` defaults to every column."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(
        F.concat(F.lit(prefix), F.col(key).cast("string")).alias("cache_key"),
        F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value"),
    )


def read_back_json(entries: DataFrame, schema: StructType) -> DataFrame:
    """Parse cache values back into typed rows of ``schema``."""
    parsed = entries.select(F.from_json("value", schema, JSON_OPTIONS).alias("_row"))
    return parsed.select(*[F.col(f"_row.{f.name}").alias(f.name) for f in schema.fields])
