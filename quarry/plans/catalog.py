"""Catalogue jobs: what the project's tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import table_shape
from quarry.sources.tables import PROJECT_TABLES, table


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and each column's type and position, for every project table."""
    out = None
    for name in PROJECT_TABLES:
        shape = table_shape(table(spark, root, name, declared=False), name)
        out = shape if out is None else out.unionByName(shape)
    return out


_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
          "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "FLOAT[]": "array<float>", "DATE": "date"}


def _profiles_sql() -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _TYPES.items())
    parts = []
    for name in PROJECT_TABLES:
        parts.append(
            f"SELECT '{name}' AS table_name, c.column_name, CASE c.data_type {cases} ELSE lower(c.data_type) END AS data_type, "
            f"CAST(c.column_index AS INTEGER) AS position, (SELECT COUNT(*) FROM {name}) AS rows, "
            f"CAST((SELECT COUNT(*) FROM duckdb_columns() WHERE table_name = '{name}') AS INTEGER) AS columns "
            f"FROM duckdb_columns() c WHERE c.table_name = '{name}'")
    return " UNION ALL ".join(parts)


TABLE_PROFILES_SQL = _profiles_sql()

# Raw logs and the columns that should identify a record.
RECORD_KEYS = {
    "play_log": ["session_id", "item_in_session"],
    "trial_units": ["exposure_id"],
    "movie_ratings": ["user_id", "movie_id"],
}


def row_digest(rows: DataFrame) -> F.Column:
    """SHA-256 of all columns of a row: equal for equal rows, NULLs and text taken exactly."""
    def part(name: str, kind: str) -> F.Column:
        value = F.when(F.col(name) == 0, 0.0).otherwise(F.col(name)) if kind in ("float", "double") else F.col(name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(*c) for c in rows.dtypes]), 256))


def repeated_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys on more than one row of a raw log, how many rows, and how many different ones.

    Equal rows are counted first, so a key that repeats often is small by the
    time its versions are counted.  A digest stands for the other columns, so
    that only keys and digests are shuffled.
    """
    out = None
    for name, keys in RECORD_KEYS.items():
        rows = table(spark, root, name)
        versions = rows.groupBy(*keys, row_digest(rows).alias("__row")).agg(F.count(F.lit(1)).alias("__times"))
        found = (versions.groupBy(*keys).agg(F.sum("__times").alias("times"), F.count(F.lit(1)).alias("versions"))
                 .where("times > 1").select(F.lit(name).alias("table_name"), F.concat_ws("/", *keys).alias("record_key"), "times", "versions"))
        out = found if out is None else out.unionByName(found)
    return out


REPEATED_RECORD_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, concat_ws('/', {", ".join(keys)}) AS record_key, CAST(SUM(n) AS BIGINT) AS times, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS n FROM {name} GROUP BY ALL) GROUP BY {", ".join(keys)} HAVING SUM(n) > 1
""" for name, keys in RECORD_KEYS.items())
