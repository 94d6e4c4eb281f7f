"""Expose sources, stored tables, results, samples and remote tables to SQL as temporary views."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from contactloom.catalog.changes import TABLES
from contactloom.catalog.stored import TableCatalog
from contactloom.functions.table_ids import TABLE_REFERENCE_PATTERN
from contactloom.functions.types import quoted
from contactloom.sources.stored import Store, StoredTable
from contactloom.sources.tables import SourceError, Sources


class SqlTables:
    """The tables available to SQL queries. Names are resolved in this order of precedence:

    1. sources and their ``aliases``, such as ``{"legs": "segments"}``;
    2. registered remote names in backticks, which the catalog resolves to a full source table;
    3. stored tables, followed by stored results;
    4. samples of registered tables, by short name.

    SQL runs in the caller's session and can use its registered functions.
    """

    def __init__(
        self, sources: Sources, store: Store, aliases: Mapping[str, str] | None = None
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.store = store
        self.source_names = {name: name for name in sources.names()} | dict(
            aliases or {}
        )

    @cached_property
    def catalog(self) -> TableCatalog:
        return TableCatalog(
            self.store,
            self.sources[TABLES.table] if TABLES.table in self.source_names else None,
        )

    @contextmanager
    def visible_to(self, sql: str) -> Iterator[None]:
        """Register the tables referenced in ``sql`` as read-only views for the duration of the context."""
        shadowed_views: dict[str, DataFrame | None] = {}
        remote_sources = self._remote_sources(sql)
        try:
            for name, df in self._mentioned_in(sql, remote_sources):
                if name.lower() not in shadowed_views:
                    shadowed_views[name.lower()] = self._existing_view(name)
                    # Spark rejects inserts into a projection, which protects the underlying files.
                    df.select("*").createOrReplaceTempView(quoted(name))
            yield
        except AnalysisException as error:
            name = (
                (error.getMessageParameters() or {}).get("relationName", "").strip("`")
            )
            if name in remote_sources:
                raise SourceError(
                    f"`{name}` is registered, but its source '{remote_sources[name]}' is missing."
                ) from error
            raise
        finally:
            for name, previous_df in shadowed_views.items():
                self.spark.catalog.dropTempView(name)
                if previous_df is not None:
                    previous_df.createTempView(quoted(name))

    def _remote_sources(self, sql: str) -> dict[str, str]:
        names = set(re.findall(TABLE_REFERENCE_PATTERN, sql)) - self.source_names.keys()
        return self.catalog.source_names(names) if names else {}

    def _mentioned_in(
        self, sql: str, remote_sources: Mapping[str, str]
    ) -> Iterator[tuple[str, DataFrame]]:
        def is_referenced(name: str) -> bool:
            return bool(
                re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, re.IGNORECASE)
            )

        available_remotes = {
            name: source
            for name, source in remote_sources.items()
            if source in self.source_names
        }
        for name, source in (self.source_names | available_remotes).items():
            if is_referenced(name):
                yield name, self.sources.scan(source)
        for namespace in (self.store.tables, self.store.results):
            for name in filter(is_referenced, namespace.names()):
                if (table := namespace[name]).exists():
                    yield name, table.read()
        # Short names may differ only by case, so exact-case matches take precedence.
        for name, sample in sorted(
            self._samples(sql).items(), key=lambda item: item[0] not in sql
        ):
            yield name, sample.read()

    def _samples(self, sql: str) -> dict[str, StoredTable]:
        names = {*re.findall(r"\w+", sql), *re.findall(r"(?<=`)[^`]+(?=`)", sql)}
        return self.catalog.samples(names) if self.store.samples.names() else {}

    def _existing_view(self, name: str) -> DataFrame | None:
        catalog = self.spark.catalog
        is_temp_view = (
            catalog.tableExists(quoted(name))
            and catalog.getTable(quoted(name)).isTemporary
        )
        return self.spark.table(quoted(name)) if is_temp_view else None
