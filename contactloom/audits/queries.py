"""Named queries that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from contactloom.audits import exclusions, feeds, interactions, lookups
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.operators.interactions import InteractionPlan, Variant
from contactloom.operators.tables import count_loaded_rows
from contactloom.rules import CLOSING_RULES, Rules
from contactloom.sources.stored import Store
from contactloom.sources.tables import Sources

PROFILED_TABLES = (
    "segments",
    "bot_sessions",
    "post_call",
    "claims",
    "volume_facts",
    "skills",
    "queue_country",
    "table_metadata",
)


def bot_load_check(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 2
) -> DataFrame:
    """Check that the bot table is loaded by counting its rows in total and for the given month."""
    return count_loaded_rows(
        Sources(spark, data_dir)["bot_sessions"], START_TIME_COLUMN, year, month
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse type, row count and null count of every source table column."""
    return feeds.profile_tables(
        Sources(spark, data_dir).open(*PROFILED_TABLES), PROFILED_TABLES
    )


def source_daily_completeness(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return daily row counts per feed, flagging days with no rows or less than half the baseline."""
    return feeds.compute_daily_completeness(
        Sources(spark, data_dir), rules.window_start, rules.run_date
    )


def post_call_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly post-call analysis coverage and load lag for agent conversations."""
    sources = Sources(spark, data_dir)
    return feeds.compute_analysis_coverage(sources["segments"], sources["post_call"])


def conflicting_conversation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations with conflicting date, channel, market or topic values."""
    return feeds.find_conflicting_values(Sources(spark, data_dir))


def segment_exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = CLOSING_RULES,
    store: Store | None = None,
) -> DataFrame:
    """Summarise raw leg outcomes by month and overwrite the quarantine table with the excluded legs."""
    segments = Sources(spark, data_dir)["segments"]
    quarantine = (store or Store.scratch(spark)).rejected["segments"]
    quarantine.replace(exclusions.get_quarantined_legs(segments, rules))
    return exclusions.build_leg_funnel(segments, quarantine.read())


def claim_exclusion_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Count the ticket records excluded by each of the seven rules."""
    return exclusions.build_claim_funnel(Sources(spark, data_dir)["claims"], rules)


def queue_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, conflicting and unused queue dictionary entries, and count each queue's legs with no country."""
    sources = Sources(spark, data_dir)
    return lookups.audit_dictionary(
        sources["segments"], sources["skills"], sources["queue_country"]
    )


def suggest_queue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dictionary matches for misspelt queue names."""
    sources = Sources(spark, data_dir)
    return lookups.find_nearest_dictionary_names(sources["segments"], sources["skills"])


def interaction_version_diff(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the conversations that differ between the default and revised builds."""
    sources = Sources(spark, data_dir)
    v1_rows, v2_rows = (
        InteractionPlan(sources, rules, variant, nested=False).rows()
        for variant in Variant
    )
    return interactions.compare_versions(v1_rows, v2_rows)


def interaction_id_audit(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Report duplicate IDs in the interaction table and their causes."""
    sources = Sources(spark, data_dir)
    unified = InteractionPlan(sources, rules, nested=False).unified()
    return interactions.find_duplicate_ids(unified, sources["queue_country"])


def market_origin_audit(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Count interactions by the source of their market: bot session, ticket language, queue country or default."""
    sources = Sources(spark, data_dir)
    unified = InteractionPlan(sources, rules, nested=False).unified()
    return interactions.summarise_market_origins(unified, sources["queue_country"])
