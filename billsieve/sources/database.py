"""JDBC access to the invoice and receipt tables in a relational database."""

import math
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billsieve import schemas
from billsieve.functions.sql import aliased_columns
from billsieve.operators.skew import Lookup
from billsieve.sources.store import Store
from billsieve.sources.tables import RowFilter, conform_to_schema, create_empty_df
from billsieve.storage import materialize, materialize_with_metrics

SETTINGS_PREFIX = "spark.billsieve.jdbc."
COLUMNS_PREFIX = "spark.billsieve.column."
CONNECTIONS_SETTING = "spark.billsieve.connections"
EXACT_TEXT_SETTING = "spark.billsieve.exactText"

# Per-dialect SQL templates that distinguish strings the database collation may treat as equal.
_EXACT_TEXT_SQL_BY_DIALECT = {
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
    "postgresql": "convert_to({}, 'UTF8')",
    "sqlserver": "CAST({} AS VARBINARY(MAX))",
}

# Spark stores strings in Derby as CLOBs, which Derby cannot compare. This is its longest comparable string type.
_DERBY_TEXT = "VARCHAR(32672)"


def _get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as `user` and `password`."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Read the URL and connection properties from `spark.billsieve.jdbc.*`. Return None if `url` is unset."""
        settings = _get_settings_with_prefix(spark, SETTINGS_PREFIX)
        return cls(settings.pop("url"), settings) if "url" in settings else None

    @property
    def kind(self) -> str:
        """The dialect named in the JDBC URL, such as `postgresql`."""
        return self.url.split(":")[1]

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC connection in auto-commit mode and close it on exit."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a single SQL statement in the database."""
        with self.connect(spark) as connection:
            connection.createStatement().executeUpdate(statement)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null. SQL databases reject them, and they already count as missing amounts."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: F.when(F.abs(name) < math.inf, F.col(name)) for name in double_cols}
    )


def _balance_date_ranges(
    rows_per_day: list[tuple[date, int]], connections: int
) -> list[tuple[date, int]]:
    """Group days into ranges balanced by row count, and return each range's start date and partition count."""
    target_size = sum(row_count for _, row_count in rows_per_day) / connections
    start_dates, sizes = [], []
    for day, row_count in sorted(rows_per_day):
        if not sizes or sizes[-1] >= target_size:
            start_dates.append(day)
            sizes.append(0)
        sizes[-1] += row_count
    return [
        (start, max(1, int(size / target_size)))
        for start, size in zip(start_dates, sizes, strict=True)
    ]


@dataclass(frozen=True)
class JdbcTable:
    """A database table that is read and written over parallel JDBC connections.

    The database pre-filters and groups rows, but Spark does the final comparison, so strings match exactly under
    any collation. `column_names` maps schema column names to their database names where they differ.
    """

    spark: SparkSession
    database: Database
    name: str
    schema: StructType
    column_names: dict[str, str] = field(default_factory=dict)
    connections: int = 8

    def _stored_name(self, column: str) -> str:
        return self.column_names.get(column, column)

    def create_if_missing(self) -> None:
        """Create the table if it does not exist."""
        self._write(create_empty_df(self.spark, self.schema), self.name, "ignore")

    def read(self) -> DataFrame:
        """Read the table in roughly equal partitions. Date and numeric filters are pushed down to the database."""
        options = {"fetchsize": "10000", **self.database.properties}
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=self._parts(), properties=options
        )
        df = conform_to_schema(
            df.select(*map(self._stored_name, self.schema.names)).toDF(
                *self.schema.names
            ),
            self.schema,
        )
        # A no-op substr blocks predicate pushdown, so string filters never use the database collation.
        return df.withColumns(
            {
                name: F.substr(name, F.lit(1))
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )

    def snapshot(
        self, row_filter: RowFilter | None = None, among: Lookup | None = None
    ) -> DataFrame:
        """Materialize the rows and columns selected by `row_filter` to shared storage to avoid repeated JDBC reads.

        The keys in `among` are uploaded to the database so that only matching rows are fetched.
        """
        with self._only(among) as table:
            return materialize(row_filter(table.read()) if row_filter else table.read())

    def file_names(self, among: Lookup | None = None) -> DataFrame:
        """Return the distinct file names without fetching full rows."""
        return self._distinct(["filename"], among)

    def order_files(self, among: Lookup | None = None) -> DataFrame:
        """Return the distinct (`po_number`, `filename`) pairs without fetching full rows."""
        return self._distinct(["po_number", "filename"], among)

    def file_sizes(self) -> DataFrame:
        """Return the row count (`rows`) and `latest_date` per `filename` without fetching full rows."""
        return self._grouped(["filename"])

    def latest(self, column: str) -> str | None:
        """Return the maximum value of a date column, computed in the database."""
        (date_col,) = self._columns(column)
        max_date_df = self._query(f"SELECT MAX({date_col}) AS latest FROM {self.name}")
        return max_date_df.selectExpr("string(date(latest))").first()[0]

    def append(self, rows: DataFrame, max_attempts: int = 3) -> DataFrame:
        """Append `rows` atomically and return them.

        Each Spark task commits independently, and a retried task may commit twice. Tasks therefore write to a
        staging table, which is copied to the target in a single statement once its row count is validated.
        """
        rows, metrics = materialize_with_metrics(
            nullify_non_finite(conform_to_schema(rows, self.schema)), rows="count(*)"
        )
        columns = ", ".join(self._columns(*rows.columns))
        for _ in range(max_attempts):
            with self._staged(rows) as staging_table:
                if (
                    self._query(f"SELECT COUNT(*) AS n FROM {staging_table}").first()[0]
                    == metrics["rows"]
                ):
                    insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                    self.database.execute(self.spark, insert_sql)
                    return rows
        raise RuntimeError(
            f"staged rows for {self.name} were repeated or lost in {max_attempts} attempts"
        )

    @contextmanager
    def _staged(self, rows: DataFrame, **options: str) -> Iterator[str]:
        """Write `rows` to a new staging table, yield its name and drop it on exit."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._write(rows.limit(0), staging_table, "error", **options)
        try:
            self._write(rows, staging_table, "append")
            yield staging_table
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging_table}")

    @contextmanager
    def _only(self, among: Lookup | None) -> Iterator["JdbcTable"]:
        """Yield a view filtered to the keys in `among`, using a null-safe semi-join under the database collation."""
        if among is None:
            yield self
            return
        (name,), is_derby = among.stored.columns, self.database.kind == "derby"
        (key,), derby_options = self._columns(name), {
            "createTableColumnTypes": f"`{self._stored_name(name)}` {_DERBY_TEXT}"
        }
        with self._staged(
            among.stored.dropna().distinct(), **derby_options if is_derby else {}
        ) as key_table:
            if is_derby:
                self.database.execute(
                    self.spark, f"CREATE INDEX {key_table}_key ON {key_table} ({key})"
                )
            predicate = f"EXISTS (SELECT 1 FROM {key_table} k WHERE k.{key} = {self._comparable(f't.{key}')})"
            subquery = f"SELECT t.* FROM {self.name} t WHERE {predicate}"
            if not among.stored.filter(f"{name} IS NULL").isEmpty():
                subquery += f" UNION ALL SELECT * FROM {self.name} WHERE {key} IS NULL"
            yield replace(self, name=f"({subquery}) wanted")

    def _comparable(self, expr: str) -> str:
        return (
            f"CAST({expr} AS {_DERBY_TEXT})" if self.database.kind == "derby" else expr
        )

    @cached_property
    def _exact_text(self) -> str | None:
        """The SQL template that makes grouping by a string column (`{}`) exact, or None if none is known."""
        template = self.spark.conf.get(
            EXACT_TEXT_SETTING, None
        ) or _EXACT_TEXT_SQL_BY_DIALECT.get(self.database.kind)
        if template or self.database.kind != "derby":
            return template
        collation_expr = (
            "SYSCS_UTIL.SYSCS_GET_DATABASE_PROPERTY('derby.database.collation')"
        )
        (collation,) = self._query(
            f"SELECT {collation_expr} AS c FROM SYSIBM.SYSDUMMY1"
        ).first()
        # Derby's default collation is exact except that it ignores trailing spaces.
        return "LENGTH({})" if collation in (None, "UCS_BASIC") else None

    def _grouped(self, names: list[str]) -> DataFrame:
        """Group by the given string columns and return each group's row count (`rows`) and `latest_date`.

        If the database cannot group strings exactly, fetch these columns and the date and aggregate in Spark.
        """
        if self._exact_text is None:
            return (
                self.read()
                .groupBy(*names)
                .agg(
                    *aliased_columns(
                        rows="count(*)", latest_date=f"max({self._date_column})"
                    )
                )
            )
        *string_cols, date_col = self._columns(*names, self._date_column)
        group_keys = [
            *map(self._comparable, string_cols),
            *map(self._exact_text.format, string_cols),
        ]
        aliases = ", ".join(f"k{i}" for i in range(len(group_keys)))
        aliased_keys = ", ".join(f"{key} AS k{i}" for i, key in enumerate(group_keys))
        subquery = f"SELECT {aliased_keys}, {date_col} AS d FROM {self.name}"
        grouped_df = self._query(
            f"SELECT {aliases}, COUNT(*) AS n, MAX(d) AS d FROM ({subquery}) keyed GROUP BY {aliases}"
        )
        key_exprs = (f"substr(k{i}, 1) AS {name}" for i, name in enumerate(names))
        return grouped_df.selectExpr(
            *key_exprs, "bigint(n) AS rows", "date(d) AS latest_date"
        )

    def _distinct(self, names: list[str], among: Lookup | None) -> DataFrame:
        with self._only(among) as table:
            return materialize(table._grouped(names).select(*names))

    def _write(self, rows: DataFrame, table: str, mode: str, **overrides: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.database.properties,
            **overrides,
        }
        rows.toDF(*map(self._stored_name, rows.columns)).write.jdbc(
            self.database.url, table, mode, options
        )

    @property
    def _date_column(self) -> str:
        return next(
            column.name for column in self.schema if column.dataType == schemas.DATE
        )

    def _parts(self) -> list[str]:
        """Build partition predicates that cover each row once: date ranges, with skewed ones bucketed by quantity."""
        date_col, quantity_col = self._columns(self._date_column, "quantity")
        daily_counts = self._query(
            f"SELECT {date_col}, COUNT(*) AS n FROM {self.name} WHERE {date_col} IS NOT NULL GROUP BY {date_col}"
        )
        ranges = _balance_date_ranges(daily_counts.collect(), self.connections)
        bounds = [f"{{d '{start.isoformat()[:10]}'}}" for start, _ in ranges[1:]]
        inner_predicates = [
            f"{date_col} >= {low} AND {date_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        date_predicates = (
            [
                f"({date_col} < {bounds[0]} OR {date_col} IS NULL)",
                *inner_predicates,
                f"{date_col} >= {bounds[-1]}",
            ]
            if bounds
            else ["1 = 1"]
        )
        # Quantities are often round numbers, so take them modulo a prime first to avoid skewed buckets.
        hash_expr = f"{{fn ABS({{fn MOD(COALESCE({quantity_col}, 0), 101)}})}}"
        return [
            (
                predicate
                if num_buckets == 1
                else f"{predicate} AND {{fn MOD({hash_expr}, {num_buckets})}} = {bucket}"
            )
            for predicate, (_, num_buckets) in zip(
                date_predicates, ranges or [(None, 1)], strict=True
            )
            for bucket in range(num_buckets)
        ]

    def _columns(self, *names: str) -> list[str]:
        """Map schema column names to quoted database identifiers."""
        with self.database.connect(self.spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{self._stored_name(name)}{quote}" for name in names]

    def _query(self, query: str) -> DataFrame:
        """Return a DataFrame that runs `query` in the database over a single connection."""
        reader = self.spark.read.format("jdbc").options(
            **{"fetchsize": "10000", **self.database.properties}
        )
        return reader.options(url=self.database.url, query=query).load()


def with_database_tables(
    store: Store,
    spark: SparkSession,
    database: Database,
    invoice_table: str = "invoice_lines",
    receipt_table: str = "po_receipts",
    date_column: str | None = None,
) -> Store:
    """Return a copy of `store` with its invoice lines and receipts backed by `database`, creating missing tables.

    `spark.billsieve.connections` sets the number of parallel connections per table, and
    `spark.billsieve.column.<name>` maps a column to its database name. `date_column` overrides the database name
    of the date column in both tables.
    """
    column_names = _get_settings_with_prefix(spark, COLUMNS_PREFIX)
    if date_column:
        column_names |= {"invoice_date": date_column, "receipt_date": date_column}
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(JdbcTable.connections)))
    lines = JdbcTable(
        spark, database, invoice_table, schemas.INVOICE_LINES, column_names, connections
    )
    receipts = JdbcTable(
        spark, database, receipt_table, schemas.PO_RECEIPTS, column_names, connections
    )
    for table in (lines, receipts):
        table.create_if_missing()
    return replace(store, invoice_lines=lines, po_receipts=receipts)
