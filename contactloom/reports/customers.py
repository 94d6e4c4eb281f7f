"""Customer reports: repeat contact rates, contact episodes and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    to_date,
    try_divide,
    when,
)

from contactloom.functions.conditions import present
from contactloom.functions.times import hours_between, month_start
from contactloom.operators.bots import (
    START_TIME_COLUMN,
    has_known_customer,
    is_escalated,
)
from contactloom.plans.graphs import connected_components
from contactloom.plans.joins import salted_join
from contactloom.plans.ordering import session_slots, with_next_row
from contactloom.plans.staging import stage


def customer_contacts(bot_sessions: DataFrame) -> DataFrame:
    """Return one row per known customer and conversation, with its ``start`` time and ``escalated`` flag."""
    valid_sessions = bot_sessions.filter(
        has_known_customer() & present("conversation_id", START_TIME_COLUMN)
    )
    return valid_sessions.groupBy("customer_id", "conversation_id").agg(
        F.min(START_TIME_COLUMN).alias("start"),
        (count_if(is_escalated()) > 0).alias("escalated"),
    )


def repeat_rates(bot_sessions: DataFrame, within_hours: int = 168) -> DataFrame:
    """Compute the rate of repeat contacts by the same customer within ``within_hours``, per month and outcome."""
    # Aggregate contacts with the same start time into one row, so the next row always starts strictly later.
    counts_by_start = (
        customer_contacts(bot_sessions)
        .groupBy("customer_id", "start")
        .agg(
            count_if("escalated").alias("passed_on"),
            count_if(~col("escalated")).alias("kept"),
        )
    )
    with_next_contact = with_next_row(
        counts_by_start,
        ["customer_id"],
        ["start", "passed_on", "kept"],
        to_date("start"),
    )
    gap_hours = hours_between(col("start"), col("next.start"))
    outcomes = with_next_contact.select(
        month_start("start").alias("month_start"),
        when(gap_hours <= within_hours, gap_hours).alias("hours"),
        expr("stack(2, true, passed_on, false, kept) AS (escalated, contacts)"),
    )
    contact_count = col("contacts")
    repeat_count = F.sum(when(present("hours"), contact_count).otherwise(0))
    return (
        outcomes.filter(contact_count > 0)
        .groupBy("month_start", "escalated")
        .agg(
            F.sum(contact_count).alias("contacts"),
            repeat_count.alias("repeated"),
            (repeat_count / F.sum(contact_count)).alias("repeat_rate"),
            try_divide(F.sum(contact_count * col("hours")), repeat_count).alias(
                "mean_hours_to_repeat"
            ),
        )
    )


def sessionize_contacts(bot_sessions: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Group each customer's contacts into episodes in which consecutive contacts are at most ``gap_hours`` apart."""
    slots = session_slots(
        customer_contacts(bot_sessions),
        "customer_id",
        "start",
        gap_hours,
        exact_gap_joins=True,
        contacts=count("*"),
        escalated_contacts=count_if("escalated"),
    )
    return slots.groupBy(
        "customer_id", col("session_no").cast("int").alias("episode_no")
    ).agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("contacts").alias("contacts"),
        F.sum("escalated_contacts").alias("escalated_contacts"),
    )


def identity_groups(bot_sessions: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared entities (phone lines or accounts).

    An entity's customers are linked to its smallest customer id, the ``holder``, rather than pairwise,
    so an entity with n customers adds n edges. Each entity is counted once, under its holder.
    """
    entity_customers = stage(
        bot_sessions.filter(has_known_customer())
        .select("entity_id", "customer_id")
        .distinct(),
        "line-uses",
    )
    holders = (
        entity_customers.filter(present("entity_id"))
        .groupBy("entity_id")
        .agg(F.min("customer_id").alias("holder"))
    )
    edges = stage(
        salted_join(entity_customers, holders, "entity_id", "left").select(
            "customer_id", "holder"
        ),
        "line-holders",
    )
    components = connected_components(edges.toDF("source", "target")).withColumnRenamed(
        "node", "customer_id"
    )

    customers = edges.groupBy("customer_id").agg(
        count_if(col("holder") == col("customer_id")).alias("lines")
    )
    customer_components = customers.join(components, "customer_id", "left")
    members = stage(
        customer_components.withColumn(
            "component", coalesce("component", "customer_id")
        ),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("lines").alias("group_entities"),
    )
    return salted_join(members, groups, "component", "inner").drop("component", "lines")
