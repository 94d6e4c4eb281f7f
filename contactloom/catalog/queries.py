"""Named queries that run the catalog views and jobs against a data directory.

Views read the current catalogs from ``store`` if one is provided, and from the data directory otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from contactloom.catalog import analysis, browse
from contactloom.catalog.changes import QUERIES, TABLES, CatalogKind, decide_as_batch
from contactloom.catalog.describe import suggest_descriptions
from contactloom.catalog.replay import decide_in_order
from contactloom.catalog.search import rank_relevant_tables
from contactloom.catalog.stored import StoredCatalog, TableCatalog
from contactloom.functions.table_ids import joined_table_id
from contactloom.plans.joins import union_by_name
from contactloom.sources.stored import Store
from contactloom.sources.tables import Sources

Selections = Sequence[Sequence[str]]

# Tag filters for voice operations, the bot and all entries (empty selection).
DEFAULT_TAG_SELECTIONS: Selections = (("voz", "operación"), ("BOT",), ())
EXAMPLE_REQUEST = "Volumen diario de llamadas y casos por mercado"


def _load_entries(
    spark: SparkSession, data_dir: str, store: Store | None, kind: CatalogKind
) -> DataFrame:
    source_entries = Sources(spark, data_dir)[kind.table]
    return (
        StoredCatalog(store, kind, source_entries).entries()
        if store
        else source_entries
    )


def _union_catalog_views(views: Mapping[CatalogKind, DataFrame]) -> DataFrame:
    return union_by_name(
        *(
            df.select(lit(kind.table).alias("catalog_name"), "*")
            for kind, df in views.items()
        )
    )


def tag_facets(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the distinct tags in each catalog for use as filter options."""
    kinds = (TABLES, QUERIES)
    return _union_catalog_views(
        {
            kind: browse.list_distinct_tags(_load_entries(spark, data_dir, store, kind))
            for kind in kinds
        }
    )


def find_tables_by_tags(
    spark: SparkSession,
    data_dir: str,
    selections: Selections = DEFAULT_TAG_SELECTIONS,
    store: Store | None = None,
) -> DataFrame:
    """Return the registered tables matching any tag in each selection."""
    matches = browse.search_by_tags(
        _load_entries(spark, data_dir, store, TABLES), selections
    )
    return matches.select(
        "selection",
        "id",
        "short_name",
        joined_table_id().alias("full_remote_id"),
        "tags",
    )


def find_queries_by_tags(
    spark: SparkSession,
    data_dir: str,
    selections: Selections = DEFAULT_TAG_SELECTIONS,
    store: Store | None = None,
) -> DataFrame:
    """Return the saved queries matching any tag in each selection."""
    matches = browse.search_by_tags(
        _load_entries(spark, data_dir, store, QUERIES), selections
    )
    return matches.select("selection", "id", "name", "tags")


def list_saved_queries(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List each saved query with its short description, formatted tags and result table."""
    return browse.build_query_listing(_load_entries(spark, data_dir, store, QUERIES))


def catalog_storage_types(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return a data dictionary of all remote columns, with the storage type used when each is copied."""
    return browse.build_column_dictionary(_load_entries(spark, data_dir, store, TABLES))


def catalog_prompt_context(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Format each registered table as prompt context for a SQL generation assistant."""
    return browse.build_prompt_blocks(_load_entries(spark, data_dir, store, TABLES))


def find_tables_for_request(
    spark: SparkSession,
    data_dir: str,
    request: str = EXAMPLE_REQUEST,
    store: Store | None = None,
) -> DataFrame:
    """Return the 20 registered tables most relevant to a natural-language request, with their prompt text."""
    return rank_relevant_tables(_load_entries(spark, data_dir, store, TABLES), request)


def describe_catalog_tables(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Generate a draft Spanish description for each registered table without one."""
    return suggest_descriptions(_load_entries(spark, data_dir, store, TABLES))


def catalog_schema_drift(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the columns that changed between consecutive registrations of the same remote table."""
    return analysis.detect_schema_drift(_load_entries(spark, data_dir, store, TABLES))


def catalog_table_usage(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the saved queries that reference each remote table, and flag unused or unregistered tables."""
    return analysis.summarise_table_usage(
        _load_entries(spark, data_dir, store, QUERIES),
        _load_entries(spark, data_dir, store, TABLES),
    )


def table_lineage(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the direct and transitive table dependencies derived from the saved queries."""
    return analysis.lineage(_load_entries(spark, data_dir, store, QUERIES))


def browse_changed_catalogs(
    spark: SparkSession,
    data_dir: str,
    selection: Sequence[str] = DEFAULT_TAG_SELECTIONS[0],
    store: Store | None = None,
) -> DataFrame:
    """Apply pending changes to both stored catalogs, and list their entries with tag counts and prompt headings."""
    store = store or Store.scratch(spark)
    tables = apply_table_changes(spark, data_dir, store)
    saved_queries = replay_query_changes(spark, data_dir, store)
    views = {
        TABLES: browse.build_overview(
            tables,
            TABLES.name_column,
            selection,
            browse.prompt_heading().alias("heading"),
        ),
        QUERIES: browse.build_overview(saved_queries, QUERIES.name_column, selection),
    }
    return _union_catalog_views(views)


def apply_table_changes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge pending inserts, updates and deletes as one batch and return the updated table catalog."""
    sources = Sources(spark, data_dir)
    catalog = TableCatalog(store or Store.scratch(spark), sources["table_metadata"])
    catalog.apply(sources["table_changes"], decide_as_batch)
    return catalog.entries()


def replay_query_changes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Replay pending inserts, updates and deletes in order and return the updated saved queries."""
    sources = Sources(spark, data_dir)
    catalog = StoredCatalog(
        store or Store.scratch(spark), QUERIES, sources["saved_queries"]
    )
    catalog.apply(sources["query_changes"], decide_in_order)
    return catalog.entries()
