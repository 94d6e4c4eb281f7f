"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes the old files before it writes the new ones, so a failed run
loses the table, and a table cannot be rebuilt from itself. Here each write goes to a new directory
and is committed by a numbered manifest listing the table's directories, so readers always see a
consistent snapshot. Concurrent writers are not supported, and files are never deleted.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from contactloom.functions.times import in_named_months, month_name
from contactloom.session import scratch_folder, session_settings, shuffle_partitions
from contactloom.sources import files
from contactloom.sources.literals import create_literal_df
from contactloom.sources.upserts import (
    apply_upserts,
    build_upsert_rows,
    get_latest_upserts,
    upsert_schema,
)

PART_COLUMN = "stored_part"
# Appended partitions are named <month><separator><write ID>. The month is empty unless partitioned by month.
APPEND_SEPARATOR = "~"
# Above these limits, the smallest upserts, or a month's smallest appended partitions, are compacted.
MAX_PENDING_UPSERTS = 16
MAX_APPENDED_PARTS = 8
# The full table is rewritten only once pending upserts reach this fraction of its size.
REWRITE_SHARE = 0.25
# Minimum number of hash buckets for a partitioned write. With fewer, one task can receive many partitions.
PART_BUCKETS = 256
# Maximum concurrent file writers per task before Spark falls back to sorting. Each one buffers a row group.
OPEN_FILES = 64
OPEN_FILE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """The manifest of a table snapshot."""

    number: int = 0
    schema: dict | None = None
    # Maps each partition name to its directory.
    parts: dict[str, str] = field(default_factory=dict)
    # Directories of upserts not yet compacted into the partitions, and their merge keys.
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    # Partitions known to contain no keys from the pending upserts.
    untouched: list[str] = field(default_factory=list)
    # Time column used for monthly partitioning, if any.
    months_of: str | None = None
    # Progress metadata recorded by the writer.
    notes: dict = field(default_factory=dict)


def _month_of(part: str) -> str:
    return part.partition(APPEND_SEPARATOR)[0]


class StoredTable:
    """A versioned table at ``path``. A *part* is a named partition, such as a month, with its own directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._known = Version()

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        number = self._known.number
        if not number:
            names = files.list_names(self.spark, f"{self.path}/versions")
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while files.exists(self.spark, self._version_file(number + 1)):
            number += 1
        if number != self._known.number:
            self._known = Version(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )
        return self._known

    def exists(self) -> bool:
        return self.version().schema is not None

    def folders(self) -> list[str]:
        """Return the current version's Parquet directories, for tools that read the files directly."""
        version = self.version()
        if version.upserts:
            raise ValueError(f"{self.path} has pending upserts. Compact it first.")
        return [f"{self.path}/{folder}" for folder in version.parts.values()]

    def read(self) -> DataFrame:
        version = self.version()
        return self._merged(version, list(version.parts))

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read the given months, such as ``2025-03-01`` or ``undated``, pruning all other partitions."""
        version, months = self.version(), set(months)
        if version.months_of is None:
            raise ValueError(f"{self.path} is not stored by month.")
        rows = self._merged(
            version, [name for name in version.parts if _month_of(name) in months]
        )
        return (
            rows.filter(in_named_months(col(version.months_of), months))
            if version.upserts
            else rows
        )

    def read_parts(self, names: Iterable[str]) -> DataFrame:
        """Read the named partitions without applying pending upserts."""
        version = self.version()
        return self._scan(
            self._schema(version), [version.parts[name] for name in names]
        )

    def row_count(self) -> int:
        return self.read().count()

    def create(self, schema: StructType, months_of: str | None = None) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(
                self.version(),
                notes=None,
                schema=schema.jsonValue(),
                months_of=months_of,
            )

    def replace(
        self, rows: DataFrame, part: Column | None = None, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``rows``. ``part`` defines partitions that can be replaced individually."""
        self.publish(
            Version(schema=rows.schema.jsonValue(), parts=self._write(rows, part)),
            notes,
        )

    def draft_by_month(
        self, rows: DataFrame, time_column: str, rebalance: bool = True
    ) -> Version:
        """Write ``rows`` partitioned by month and return an uncommitted version to pass to ``publish``.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per month it holds. Use this
        for wide rows in well-sized partitions, whose shuffle size is several times their size on disk.
        """
        parts = self._write(rows, month_name(time_column), rebalance)
        return Version(
            schema=rows.schema.jsonValue(), parts=parts, months_of=time_column
        )

    def publish(self, draft: Version, notes: Mapping | None = None) -> None:
        """Commit ``draft`` as the next version, replacing the table's contents."""
        self._publish(replace(draft, number=self.version().number), notes)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``transform`` applied to its rows, preserving any monthly partitioning."""
        rows = transform(self.read())
        time_column = self.version().months_of
        if time_column in rows.columns:
            self.publish(self.draft_by_month(rows, time_column), notes)
        else:
            self.replace(rows, notes=notes)

    def replace_parts(
        self,
        rows: DataFrame,
        part: Column | str,
        stale: Iterable[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, drop the ``stale`` ones, and keep the rest."""
        self.compact()
        base, stale = self.version(), set(stale)
        retained_parts = {
            name: folder
            for name, folder in base.parts.items()
            if _month_of(name) not in stale
        }
        self._publish(
            base,
            notes,
            schema=rows.schema.jsonValue(),
            parts=retained_parts | self._write(rows, part),
        )

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``rows``, compacting small appends to limit the number of directories."""
        self.compact()
        base, write_id = self.version(), uuid.uuid4().hex
        new_parts = self._write(
            rows, month_name(base.months_of) if base.months_of else ""
        )
        parts = base.parts | {
            f"{month}{APPEND_SEPARATOR}{write_id}": folder
            for month, folder in new_parts.items()
        }

        appends_by_month = defaultdict(list)
        for name in (name for name in parts if APPEND_SEPARATOR in name):
            appends_by_month[_month_of(name)].append(parts[name])
        for month, folders in appends_by_month.items():
            if len(folders) > MAX_APPENDED_PARTS:
                to_merge = self._smallest(folders)
                parts = {
                    name: folder
                    for name, folder in parts.items()
                    if folder not in to_merge
                }
                merged = self._scan(rows.schema, to_merge).hint("rebalance")
                parts |= self._write(
                    merged, f"{month}{APPEND_SEPARATOR}{write_id}-merged"
                )
        self._publish(base, notes, schema=rows.schema.jsonValue(), parts=parts)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        retire: DataFrame | None = None,
        notes: Mapping | None = None,
        months: Iterable[str] | None = None,
    ) -> None:
        """Delete all existing rows whose key appears in ``rows`` or ``retire``, then insert ``rows``.

        If known, pass the ``months`` that contain those existing rows so that other months skip merge-on-read.
        """
        if not self.version().parts:
            self.append(rows, notes)
            return
        if self.version().keys != list(keys) or self._is_due_for_rewrite():
            self.compact()
        base = self.version()
        pending = base.upserts
        if len(pending) >= MAX_PENDING_UPSERTS:
            to_merge = self._smallest(pending)
            merged = get_latest_upserts(
                self._scan(upsert_schema(self._schema(base)), to_merge), keys
            ).hint("rebalance")
            pending = [
                *(folder for folder in pending if folder not in to_merge),
                *self._write(merged, None).values(),
            ]
        [folder] = self._write(
            build_upsert_rows(rows, keys, retire, base.number), part=None
        ).values()

        touched_months = set(map(_month_of, base.parts) if months is None else months)
        previously_untouched = base.untouched if base.upserts else base.parts
        untouched = [
            name
            for name in previously_untouched
            if _month_of(name) not in touched_months
        ]
        self._publish(
            base,
            notes,
            upserts=[*pending, folder],
            keys=list(keys),
            untouched=untouched,
        )

    def compact(self) -> None:
        """Rewrite the table with any pending upserts applied, to avoid merge-on-read."""
        version = self.version()
        if version.upserts:
            self.rewrite(lambda df: df, version.notes)

    def drop(self) -> None:
        """Soft-delete the table. Its files remain in superseded directories."""
        self._publish(Version(self.version().number), notes=None)

    def superseded_folders(self) -> list[str]:
        """List directories left by older versions and failed runs. They can be purged once no job is using them."""
        version = self.version()
        referenced = {*version.parts.values(), *version.upserts}
        write_dirs = [
            f"data/{name}" for name in files.list_names(self.spark, f"{self.path}/data")
        ]
        data_dirs = [
            folder
            for write_dir in write_dirs
            for folder in self._parts_in(write_dir).values() or [write_dir]
        ]
        return [
            f"{self.path}/{folder}" for folder in data_dirs if folder not in referenced
        ]

    def _merged(self, version: Version, parts: list[str]) -> DataFrame:
        schema = self._schema(version)
        if not version.upserts:
            return self._scan(schema, [version.parts[name] for name in parts])
        touched_rows = self._scan(
            schema,
            [version.parts[name] for name in parts if name not in version.untouched],
        )
        merged = apply_upserts(
            touched_rows,
            self._scan(upsert_schema(schema), version.upserts),
            version.keys,
        )
        untouched_dirs = [
            version.parts[name] for name in parts if name in version.untouched
        ]
        return (
            merged.unionByName(self._scan(schema, untouched_dirs))
            if untouched_dirs
            else merged
        )

    def _is_due_for_rewrite(self) -> bool:
        version = self.version()
        if len(version.upserts) < MAX_PENDING_UPSERTS:
            return False
        return sum(map(self._size, version.upserts)) >= REWRITE_SHARE * sum(
            map(self._size, version.parts.values())
        )

    def _smallest(self, folders: Iterable[str]) -> list[str]:
        """Select at least two directories to compact, skipping the largest while it exceeds the rest combined."""
        sizes, sorted_dirs = zip(
            *sorted((self._size(folder), folder) for folder in folders)
        )
        cutoffs = [
            count
            for count, total in enumerate(accumulate(sizes), start=1)
            if 2 * sizes[count - 1] <= total
        ]
        return list(sorted_dirs[: max([2, *cutoffs])])

    def _size(self, folder: str) -> int:
        return files.size(self.spark, f"{self.path}/{folder}")

    def _schema(self, version: Version) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return StructType.fromJson(version.schema)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _write(
        self, rows: DataFrame, part: Column | str | None, rebalance: bool = True
    ) -> dict[str, str]:
        """Write to a new directory and return each partition's path. If ``part`` is None, generate a name."""
        write_id = uuid.uuid4().hex
        folder = f"data/{write_id}"
        if not isinstance(part, Column):
            rows.write.parquet(f"{self.path}/{folder}")
            return {write_id if part is None else part: folder}
        rows = rows.withColumn(PART_COLUMN, part)
        path = f"{self.path}/{folder}"
        if rebalance:
            # Rebalancing splits large partitions across tasks and writes each small one as a single file.
            num_buckets = max(shuffle_partitions(self.spark), PART_BUCKETS)
            rows.hint("rebalance", num_buckets, PART_COLUMN).write.partitionBy(
                PART_COLUMN
            ).parquet(path)
        else:
            with session_settings(
                self.spark,
                {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)},
            ):
                rows.write.option("parquet.block.size", OPEN_FILE_BYTES).partitionBy(
                    PART_COLUMN
                ).parquet(path)
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = [
            name
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(f"{PART_COLUMN}=")
        ]
        return {
            unquote(name.removeprefix(f"{PART_COLUMN}=")): f"{folder}/{name}"
            for name in names
        }

    def _publish(self, base: Version, notes: Mapping | None, **changes: object) -> None:
        version = replace(
            base,
            number=base.number + 1,
            notes={**base.notes, **(notes or {})},
            **changes,
        )
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


class Namespace:
    """A directory of stored tables. Table names are percent-encoded to prevent path traversal."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> StoredTable:
        if not name:
            raise ValueError("A stored table needs a name.")
        return StoredTable(
            self.spark, f"{self.folder}/{quote(name, safe='').replace('.', '%2E')}"
        )

    def names(self) -> list[str]:
        return [unquote(name) for name in files.list_names(self.spark, self.folder)]


class Store:
    """Storage for all job output. Each output type has its own namespace, so it cannot overwrite another type."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = Namespace(spark, f"{self.root}/tables")
        self.results = Namespace(spark, f"{self.root}/results")
        self.samples = Namespace(spark, f"{self.root}/samples")
        self.catalog = Namespace(spark, f"{self.root}/catalog")
        self.rejected = Namespace(spark, f"{self.root}/rejected")
        # Job state persisted between runs.
        self.progress = Namespace(spark, f"{self.root}/progress")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store for temporary output under the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "store"))
