"""Named queries that run the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from contactloom.operators.interactions import InteractionPlan
from contactloom.operators.post_call import select_analyses
from contactloom.operators.queries import enriched_segments
from contactloom.reports import (
    audience,
    bot,
    customers,
    queues,
    reasons,
    tickets,
    volume,
    workforce,
)
from contactloom.rules import CLOSING_RULES, Rules
from contactloom.sources.stored import Store
from contactloom.sources.tables import Sources


def channel_volume(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return contact counts and weighted volume per channel for the given year."""
    return volume.yearly_channel_volume(Sources(spark, data_dir)["volume_facts"], year)


def channel_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume per channel, with channel share, year-to-date and prior-year figures."""
    return volume.monthly_channel_trend(Sources(spark, data_dir)["volume_facts"])


def interaction_volume_cube(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return monthly interaction counts by market, channel and handling label, with all subtotals."""
    return volume.monthly_interaction_cube(
        InteractionPlan(Sources(spark, data_dir), rules, nested=False).rows()
    )


def org_handle_time(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Roll up handle time to every level of the organisation hierarchy."""
    return workforce.handle_time_by_organisation(
        enriched_segments(spark, data_dir, rules)
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, headcount, handle time and hold metrics per outsourcing vendor."""
    return workforce.monthly_vendor_scores(Sources(spark, data_dir)["segments"])


def top_agents_per_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's top three agents by handle time, with their pace relative to the queue's."""
    return workforce.top_agents(Sources(spark, data_dir)["segments"])


def agent_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent retention over time by vendor and monthly cohort."""
    return workforce.retention_by_cohort(Sources(spark, data_dir)["segments"])


def quality_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty random conversations per vendor and month for quality review, with sampling weights."""
    return workforce.sample_for_review(Sources(spark, data_dir)["segments"])


def queue_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each main queue, return the other queues that its conversations pass through."""
    return queues.transfer_pairs(Sources(spark, data_dir)["segments"])


def queue_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score queues by PageRank over the transfer graph."""
    return queues.rank_by_transfers(queue_transfer_pairs(spark, data_dir))


def queue_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a queue's volume far exceeded its average over the previous four weeks."""
    return queues.volume_spikes(Sources(spark, data_dir)["segments"])


def approx_handle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of handle time per queue."""
    return queues.estimate_handle_time_quantiles(Sources(spark, data_dir)["segments"])


def bot_containment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bot containment rates, both gross and net of sessions that still reached an agent."""
    sources = Sources(spark, data_dir)
    return bot.containment_rates(sources["bot_sessions"], sources["segments"])


def bot_escalation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination queues and agent handle time for each escalated bot intent."""
    sources = Sources(spark, data_dir)
    return bot.escalation_routes(sources["bot_sessions"], sources["segments"])


def bot_agent_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix of the bot's topic against the topic from post-call analysis."""
    sources = Sources(spark, data_dir)
    return bot.topic_confusion_matrix(sources["bot_sessions"], sources["post_call"])


def repeat_contact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day repeat contact rates for contained and escalated contacts."""
    return customers.repeat_rates(Sources(spark, data_dir)["bot_sessions"])


def customer_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's contacts into episodes that end after 24 hours of inactivity."""
    return customers.sessionize_contacts(Sources(spark, data_dir)["bot_sessions"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared phone lines or messaging accounts, such as households and agencies."""
    return customers.identity_groups(Sources(spark, data_dir)["bot_sessions"])


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the stored sketches and estimate distinct bot customers per month, per market and overall."""
    sketch_table = (store or Store.scratch(spark)).tables["customer_sketches"]
    sketch_table.replace(
        audience.customer_sketches(Sources(spark, data_dir)["bot_sessions"])
    )
    return audience.estimate_distinct_customers(sketch_table.read())


def approx_frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone lines and accounts estimated to have more than 0.1% of bot sessions."""
    return audience.find_frequent_callers(Sources(spark, data_dir)["bot_sessions"])


def approx_intent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of bot intents."""
    return audience.estimate_intent_overlap(Sources(spark, data_dir)["bot_sessions"])


def contact_reason_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations per topic, subtopic and request, each with its share of the parent level."""
    return reasons.reason_tree(Sources(spark, data_dir)["post_call"])


def top_reasons_per_market(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return the five most frequent contact reasons per market and quarter, across calls, bots and tickets."""
    return reasons.top_reasons(
        InteractionPlan(Sources(spark, data_dir), rules, nested=False).rows()
    )


def handle_time_by_reason(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Return agent handle time per contact reason."""
    analyses = select_analyses(Sources(spark, data_dir)["post_call"], rules)
    return reasons.cost_by_reason(enriched_segments(spark, data_dir, rules), analyses)


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and 90th-percentile resolution times per ticket team and month."""
    return tickets.resolution_times(Sources(spark, data_dir)["claims"])


def ticket_daily_backlog(
    spark: SparkSession, data_dir: str, rules: Rules = CLOSING_RULES
) -> DataFrame:
    """Count open tickets, those over a week old, and new tickets for each day of the reporting window."""
    return tickets.daily_backlog(
        Sources(spark, data_dir)["claims"], rules.window_start, rules.run_date
    )


def ticket_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket reassignments between teams and the wait time before each."""
    return tickets.team_reassignments(Sources(spark, data_dir)["claims"])


def frequent_ticket_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that frequently co-occur on a ticket."""
    return tickets.frequent_tag_sets(Sources(spark, data_dir)["claims"])
