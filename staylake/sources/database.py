"""Read and write relational database tables over JDBC."""

import os
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.json_text import maps_as_json

URL_SETTING = "spark.staylake.jdbc.url"
BATCH_ROWS = 20_000
_PUBLISH_ATTEMPTS = 3

DatabaseMode = Literal["fail", "replace", "append"]
_SAVE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


@dataclass(frozen=True)
class Database:
    """A JDBC database read and written by at most ``connections`` concurrent tasks.

    ``properties`` are passed to JDBC, for example ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """The database that ``spark.staylake.jdbc.url`` names.

        A local session without that setting gets Spark's embedded Derby, which lives in this
        process's memory and opens no port.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
        return cls(spark, "jdbc:derby:memory:staylake;create=true")

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: DatabaseMode = "fail",
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        """Insert ``df`` in batches, using one transaction per connection.

        New tables use the DataFrame's column types, with maps stored as JSON strings. Use
        ``column_types`` to override a column with another Spark type, such as ``VARCHAR(40)``.
        """
        flat_df = maps_as_json(df)
        types = dict(flat_df.dtypes) | dict(column_types or {})
        options = {
            "createTableColumnTypes": ", ".join(
                f"`{col}` {dtype}" for col, dtype in types.items()
            ),
            "batchsize": str(BATCH_ROWS),
            "numPartitions": str(self.connections),
            **self.properties,
        }
        flat_df.write.jdbc(self.url, table, _SAVE_MODES[mode], options)

    def publish(
        self,
        df: DataFrame,
        table: str,
        mode: DatabaseMode = "fail",
        index: str | None = None,
    ) -> None:
        """Write ``df`` and, unless appending, validate the row count to detect duplicate inserts.

        If an executor is lost just after a task commits, the retried task inserts its rows again.
        A count mismatch triggers a rewrite. Once the counts match, the ``index`` column is indexed.
        """
        for _ in range(_PUBLISH_ATTEMPTS):
            self.write(df, table, mode)
            if mode == "append":
                return
            if self.row_count(table) == df.count():
                if index:
                    self.create_index(table, index)
                return
            mode = "replace"
        raise RuntimeError(
            f"Table {table} does not hold the rows that were written to it"
        )

    def row_count(self, table: str) -> int:
        return self.read_query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]

    def create_index(self, table: str, column: str) -> None:
        """Create an index on ``column`` so range queries avoid a full table scan."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            name = f"{table.rpartition('.')[2]}_by_{column}"
            connection.createStatement().execute(
                f'CREATE INDEX {name} ON {table} ("{column}")'
            )

    def even_ranges(self, df: DataFrame, column: str) -> list[str]:
        """Build one partition predicate per connection from the quantiles of an integer column.

        Equal-width ranges would be skewed because listing IDs cluster at both ends of their range.
        Together, the predicates cover all values, including nulls and values absent from ``df``.
        """
        num_ranges = min(self.connections, self.spark.sparkContext.defaultParallelism)
        quantiles = df.approxQuantile(
            column, [i / num_ranges for i in range(num_ranges)], 0.001
        )
        bounds = sorted({int(value) for value in quantiles[1:]})
        name = f'"{column}"'
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{name} < {bounds[0]}",
            *inner_ranges,
            f"{name} >= {bounds[-1]} OR {name} IS NULL",
        ]

    def read_table(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table, using one connection per predicate if given (see ``even_ranges``)."""
        options = {"fetchsize": str(BATCH_ROWS), **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def read_query(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read_table(f"({query}) AS result", predicates)
