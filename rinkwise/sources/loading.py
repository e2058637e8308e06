"""Loading landed tables under their declared schemas, and data-quality rules.

A landed file may hold values its declared type cannot take (text in a
number column, a wider integer) or null keys. Loading casts every column to
its declared type with ``try_cast``; a row is rejected when a present value
does not survive the cast or when a key or audit column is null. Rejected
rows are quarantined with their reason rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.functions.columns import checked_cast
from rinkwise.sources.schemas import (
    AUDIT_COLUMNS,
    KEYS,
    LENGTH_LIMITS,
    SCHEMAS,
    SOURCE_LENGTH_LIMIT,
)
from rinkwise.sources.tables import table_path


def typed_with_reason(raw: DataFrame, table: str) -> DataFrame:
    """Cast a landed frame to the declared schema and add ``reason`` (null when accepted)."""
    schema = SCHEMAS[table]
    present = set(raw.columns)
    casts, failures = [], []
    for field in schema.fields:
        if field.name in present:
            typed, bad = checked_cast(F.col(field.name), raw.schema[field.name].dataType, field.dataType)
            failures.append(F.when(bad, F.lit(f"bad {field.name}")))
        else:
            typed = F.lit(None).cast(field.dataType)
        casts.append(typed.alias(field.name))
    required = list(dict.fromkeys(KEYS[table] + AUDIT_COLUMNS))
    cast_error = F.coalesce(*failures) if failures else F.lit(None).cast("string")
    typed_df = raw.select(*casts, cast_error.alias("_cast_error"))
    null_reason = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required]
    reason = F.coalesce(F.col("_cast_error"), *null_reason)
    return typed_df.withColumn("reason", reason).drop("_cast_error")


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table under its declared types with a ``reason`` column for rejects.

    The file's own column types are read from its footer; nothing is inferred
    from values.
    """
    raw = spark.read.parquet(table_path(root, table))
    return typed_with_reason(raw, table)


def _length_rules(table: str) -> dict[str, int]:
    rules = dict(LENGTH_LIMITS.get(table, {}))
    rules["created_source"] = SOURCE_LENGTH_LIMIT
    rules["modified_source"] = SOURCE_LENGTH_LIMIT
    return rules


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """Key, not-null and length breaches of one landed table (zero counts included)."""
    keys = KEYS[table]
    not_null = list(dict.fromkeys(keys + AUDIT_COLUMNS))
    lengths = _length_rules(table)
    checks: list[tuple[str, str, Column]] = [
        ("not_null", c, F.col(c).isNull()) for c in not_null
    ] + [
        ("length", c, F.char_length(F.col(c)) > limit) for c, limit in lengths.items()
    ]
    counts = df.agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    stack = ", ".join(
        f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks)
    )
    per_column = counts.selectExpr(
        f"stack({len(checks)}, {stack}) as (rule, column_name, violations)"
    )
    dup_keys = (
        df.groupBy(*keys)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("violations"))
        .select(
            F.lit("primary_key").alias("rule"),
            F.lit(",".join(keys)).alias("column_name"),
            "violations",
        )
    )
    return (
        per_column.unionByName(dup_keys)
        .select(
            F.lit(table).alias("table_name"),
            "rule",
            "column_name",
            F.col("violations").cast("long").alias("violations"),
        )
    )
