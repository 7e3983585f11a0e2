"""Manage typed tables in the Spark catalog and run SQL queries over them.

Tables are created as external tables, so dropping one removes its metadata but keeps its data files.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.sql import literal, quoted


class Schema:
    """A schema (database) in the session catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {literal(location)}"
        )

    def create_table(self, table: str, columns: str, location: str) -> None:
        """Create a table from DDL column definitions such as ``id bigint, title string``, if it does not exist."""
        name = self._qualified(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {literal(location)}"
        )

    def create_table_as(self, table: str, df: DataFrame, location: str) -> None:
        df.write.saveAsTable(self._qualified(table), format="parquet", path=location)

    def drop_table(self, table: str) -> None:
        """Drop a table if it exists. Raise ``ValueError`` for a managed table, whose data would be deleted."""
        name = self._qualified(table)
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).tableType == "MANAGED"
        ):
            raise ValueError(
                f"Dropping the managed table {name} would delete its data."
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, casting to the table schema. Missing columns are filled with nulls."""
        cast_exprs = [
            f"CAST({quoted(name) if name in df.columns else 'NULL'} AS {data_type})"
            for name, data_type in self.read(table).dtypes
        ]
        df.selectExpr(*cast_exprs).write.insertInto(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def columns(self, table: str) -> list[tuple[str, str]]:
        """Return the table's column names and types in schema order."""
        return self.read(table).dtypes

    def has_column(self, table: str, column: str) -> bool:
        return self.spark.catalog.tableExists(
            self._qualified(table)
        ) and column in dict(self.columns(table))

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any],
) -> DataFrame:
    """Run a query over ``tables``, binding ``:name`` parameters from ``params``. Session views are left unchanged."""
    dfs_by_placeholder = {f"table_{i}": df for i, df in enumerate(tables.values())}
    if dfs_by_placeholder:
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {{{key}}})"
            for name, key in zip(tables, dfs_by_placeholder)
        )
        sql = f"WITH {ctes} ({sql.rstrip().rstrip(';').replace('{', '{{').replace('}', '}}')}\n)"
    try:
        return spark.sql(sql, args=dict(params), **dfs_by_placeholder)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise ValueError(
            f"The parameter :{error.getMessageParameters()['name']} has no value."
        ) from error
