"""JDBC reads and writes of declared tables in an external relational database."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from adtally.functions.times import timestamp_literal
from adtally.tables import Table

_HASH_PRIME = 1009


class Database:
    """A JDBC-backed table source, usable wherever a job takes a ``TableSource``.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source. ``relations`` maps a
    declared table name to a database table name, or to an aliased subquery that renames its columns.
    ``connections`` is the maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self._url = url
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(options or {}),
        }
        self._relations = dict(relations or {})
        self._connections = connections

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table in parallel, hash-partitioned by ID. The date filter is pushed down to the database."""
        relation = self._relations.get(table.name, table.name)
        rows = self.spark.read.jdbc(
            self._url,
            relation,
            predicates=self._shares(table),
            properties=self._options,
        )
        if first_day:
            rows = rows.filter(col(table.day_of) >= timestamp_literal(first_day))
        if last_day:
            rows = rows.filter(
                col(table.day_of) < timestamp_literal(last_day + timedelta(days=1))
            )
        return table.conform(rows)

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the table's rows for the given dates."""
        rows = self.read(table, min(days, default=None), max(days, default=None))
        return rows.filter(to_date(table.day_of).isin(list(days)))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Insert ``rows`` in batches. Tasks commit independently, so only a primary key prevents duplicates."""
        options = {
            "batchsize": "10000",
            **self._options,
            "numPartitions": str(self._connections),
        }
        table.conform(rows).write.jdbc(
            self._url, self._relations.get(table.name, table.name), "append", options
        )

    def _shares(self, table: Table) -> list[str] | None:
        """Build one hash partition predicate per connection. Clustered IDs and hot keys would skew range partitions.

        The hash sums every bigint column modulo a prime, which spreads out IDs allocated with a fixed stride.
        """
        id_columns = [
            name for name, dtype in table.columns.items() if dtype == "bigint"
        ]
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({name}, 0), {_HASH_PRIME}))" for name in id_columns
        )
        return (
            [
                f"MOD({hash_expr}, {self._connections}) = {i}"
                for i in range(self._connections)
            ]
            if id_columns
            else None
        )
