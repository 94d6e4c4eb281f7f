"""Read source tables and validate them against their declared schemas."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from contactloom.sources import files
from contactloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"
SUFFIX = ".parquet"


class SourceError(Exception):
    """Raised when a source table is missing or lacks a declared column."""


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path under ``data_dir``: ``NAME.parquet`` or ``NAME``, either a file or a directory."""
    for path in (
        f"{data_dir.rstrip('/')}/{name}{SUFFIX}",
        f"{data_dir.rstrip('/')}/{name}",
    ):
        if files.exists(spark, path):
            return path
    raise SourceError(f"Table '{name}' was not found in {data_dir}.")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a source table's declared columns and cast them to their declared types."""
    schema = SCHEMAS[name]
    if df.dtypes == list(schema.items()):
        return df
    actual_columns = {column.lower() for column in df.columns}
    if missing := [column for column in schema if column not in actual_columns]:
        raise SourceError(f"Table '{name}' lacks these columns: {', '.join(missing)}.")
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


class Sources:
    """Reader for the tables in a Parquet directory, or in a Spark database given as ``catalog:DATABASE``.

    ``sources["segments"]`` returns the validated table. Each table's files are listed once, on first use,
    so all stages of a job see the same snapshot even while new files land.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}

    @property
    def _database(self) -> str | None:
        return (
            self.location.removeprefix(CATALOG_PREFIX)
            if self.location.startswith(CATALOG_PREFIX)
            else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        return conform_to_schema(self.scan(name), name)

    def scan(self, name: str) -> DataFrame:
        """Read any table as is, without schema validation."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def open(self, *names: str) -> "Sources":
        """List the files of several tables in parallel, instead of sequentially on first use."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(inheritable_thread_target(self.spark)(self.scan), names))
        return self

    def names(self) -> list[str]:
        if self._database:
            return [
                t.name
                for t in self.spark.catalog.listTables(self._database)
                if not t.isTemporary
            ]
        entries = files.list_names(self.spark, self.location)
        names = (
            name.removesuffix(SUFFIX) for name in entries if not name.startswith("_")
        )
        return [name for name in names if "." not in name]

    def _read(self, name: str) -> DataFrame:
        if not self._database:
            return self.spark.read.parquet(table_path(self.spark, self.location, name))
        if not self.spark.catalog.tableExists(f"{self._database}.{name}"):
            raise SourceError(f"Table '{name}' was not found in {self.location}.")
        return self.spark.table(f"{self._database}.{name}")


# Jobs that read several tables accept a ``Sources`` or a plain mapping from table name to DataFrame.
Tables = Sources | Mapping[str, DataFrame]
