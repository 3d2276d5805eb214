"""Sources for the instrument register and inspections: a database, or text extracts of it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructType

from phreatic.session import configure
from phreatic.sources.json_lines import parse_lines
from phreatic.sources.schemas import SCHEMAS, SchemaError
from phreatic.sources.splits import build_partition_predicates


class RelationalSource(Protocol):
    """Interface for sources of the tables declared in ``SCHEMAS``."""

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with its declared schema. Legacy text columns are returned as raw bytes."""


@dataclass(frozen=True)
class JsonLinesSource:
    """JSON Lines files in ``<folder>/<table>``, with explicit nulls and base64-encoded binary values."""

    folder: str

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an extract. A malformed line or missing column raises an error when the result is evaluated."""
        lines = parse_lines(
            configure(spark).read.text(f"{self.folder}/{name}"), SCHEMAS[name]
        )
        row = F.col("row")
        columns = StructType.fromDDL(SCHEMAS[name]).names
        has_nulls = F.array_contains(
            F.array(*(row[column].isNull() for column in columns)), True
        )
        missing_columns = F.array_except(F.lit(columns), F.json_object_keys("line"))
        error_message = F.concat_ws(
            " ", F.lit(f"extract {name} lacks"), missing_columns
        )
        validated_row = (
            F.when(
                row.isNull(),
                F.raise_error(F.lit(f"extract {name} has an unreadable line")),
            )
            .when(
                has_nulls & (F.size(missing_columns) > 0), F.raise_error(error_message)
            )
            .otherwise(row)
        )
        return lines.select(F.inline(F.array(validated_row)))


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC connection.

    Attributes:
        tables: Maps each logical table name to a database table or a parenthesized, aliased subquery. Use a
            subquery to fetch legacy text as bytes, so that the connection does not decode it.
        properties: User, password and other options of Spark's JDBC source.
        connections: Maximum number of concurrent database connections.
    """

    url: str
    tables: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a declared table in balanced range partitions of its first column, splitting hot keys by date."""
        schema = StructType.fromDDL(SCHEMAS[name])
        table = self._checked(spark, name, schema)
        date_col = next(
            (column.name for column in schema if column.dataType == DateType()), None
        )
        predicates = build_partition_predicates(
            partial(self._query, spark),
            table,
            schema.names[0],
            date_col,
            self.connections,
        )
        return _cast_to_schema(
            spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self._options()
            ),
            schema,
        )

    def read(
        self, spark: SparkSession, name: str, schema: StructType, partition_col: str
    ) -> DataFrame:
        """Read any table with the given ``schema``, partitioned into equal-width ranges of a sequential id column.

        Unlike :meth:`scan`, this does not count rows first, so it is better suited to filtered reads.
        """
        table = self._checked(spark, name, schema)
        bounds = self._query(
            spark,
            f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}",
        )
        lower_bound, upper_bound = (int(bound or 0) for bound in bounds.first())
        df = spark.read.jdbc(
            self.url,
            table,
            partition_col,
            lower_bound,
            upper_bound,
            self.connections,
            None,
            self._options(),
        )
        return _cast_to_schema(df, schema)

    def insert(self, df: DataFrame, name: str) -> None:
        """Insert rows in batches, one transaction per task."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(
            self.url, self.tables.get(name, name), "append", dict(self.properties)
        )

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.properties, "preferTimestampNTZ": "true"}

    def _query(self, spark: SparkSession, statement: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=statement, **self._options())
            .load()
        )

    def _checked(self, spark: SparkSession, name: str, schema: StructType) -> str:
        """Resolve ``name`` to its database table or subquery, and validate its columns against ``schema``."""
        table = self.tables.get(name, name)
        df = configure(spark).read.jdbc(self.url, table, properties=self._options())
        actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
        if missing_columns := set(schema.names) - actual_types.keys():
            raise SchemaError(
                f"table {name} lacks {', '.join(sorted(missing_columns))}"
            )
        binary_columns = [
            column.name for column in schema if column.dataType == BinaryType()
        ]
        if decoded_columns := [
            column for column in binary_columns if actual_types[column] != "binary"
        ]:
            raise SchemaError(
                f"table {name} gives {', '.join(decoded_columns)} as text; name a query that fetches the octets"
            )
        return table


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        )
    )
