"""Row operators: projection, filters, expansion, routing, unions and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(col) == F.lit(value))


def project_where(df: DataFrame, expr: Column, predicate: Callable[[Column], Column], name: str) -> DataFrame:
    """Project ``expr`` as ``name`` and keep rows where ``predicate`` holds; duplicates stay."""
    out = df.withColumn(name, expr)
    return out.where(predicate(F.col(name)))


def expand_by_rule(df: DataFrame, key: str, rules: dict[str, Sequence[str]], value_type: str = "long") -> DataFrame:
    """Zero or more ``(pos, value)`` rows per input row, by an exact match on ``key``.

    ``rules`` maps a key value to the columns emitted, in order; other keys emit
    nothing.
    """
    expr = None
    for k, cols in rules.items():
        arr = F.array(*[F.col(c).cast(value_type) for c in cols])
        expr = F.when(F.col(key) == F.lit(k), arr) if expr is None else expr.when(F.col(key) == F.lit(k), arr)
    empty = F.array().cast(f"array<{value_type}>")
    expr = empty if expr is None else expr.otherwise(empty)
    return df.select("*", F.posexplode(expr).alias("pos", "value"))


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Label every row with the first matching rule, or ``default`` (null tests count as no match)."""
    expr = None
    for label, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def split_routes(routed: DataFrame, labels: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """One output per route label; each row is in exactly one of them."""
    return {label: routed.where(F.col(name) == label) for label in labels}


def threshold_alerts(df: DataFrame, col: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """``(main, alerts)``: main is the input unchanged, alerts the rows with ``col > limit``."""
    return df, df.where(F.col(col) > F.lit(limit))


def active_rows(df: DataFrame, status: str = "status", deleted: int = 3) -> DataFrame:
    """Rows whose status is not the deleted code; a null status is dropped too."""
    return df.where(F.col(status) != F.lit(deleted))


def partition_by_key(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` so equal keys share a partition; rows are unchanged."""
    return df.repartition(n, key) if n else df.repartition(key)


def spread_rows(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` partitions of near-equal size."""
    return df.repartition(n)


def partition_by_modulo(df: DataFrame, key: str, n: int, part: str = "part") -> DataFrame:
    """Send each row to partition ``key mod n`` (non-negative) and record it in ``part``."""
    out = df.withColumn(part, F.pmod(F.col(key), F.lit(n)).cast("int"))
    return out.repartitionById(n, part)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs of one schema, duplicates kept; differing column types are refused."""
    first = dfs[0]
    types = [(f.name, f.dataType) for f in first.schema.fields]
    for other in dfs[1:]:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if sorted(got, key=lambda x: x[0]) != sorted(types, key=lambda x: x[0]):
            raise TypeError(f"inputs differ in column types: {types} vs {got}")
    out = first
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def merge_tagged(parts: Sequence[tuple[str, DataFrame, dict[str, Column]]]) -> DataFrame:
    """Map differently typed inputs to one schema, adding an ``origin`` label per input."""
    out = None
    for origin, df, cols in parts:
        mapped = df.select(F.lit(origin).alias("origin"), *[c.alias(n) for n, c in cols.items()])
        out = mapped if out is None else out.unionByName(mapped)
    return out


def map_partitions(
    df: DataFrame,
    fn: Callable,
    schema: StructType | str,
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Apply ``fn(resource, pandas_batch)`` to each Arrow batch of a partition.

    ``setup`` runs once before a task's first batch and ``teardown`` once after
    its last one, also when a batch fails.
    """

    def run(batches: Iterator) -> Iterator:
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
