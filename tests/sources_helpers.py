"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from tideflow.sources.sensor import LINE_SCHEMA


def lines_frame(spark, lines):
    """Sensor lines with seq 0.. and one arrival second apart, all on the primary feed."""
    base = dt.datetime(2026, 3, 1)
    rows = [(i, "primary", line, base + dt.timedelta(seconds=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
