"""Contact volume by channel, market and period."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    try_divide,
    when,
)

from contactloom.functions.aggregates import weighted_count
from contactloom.functions.times import in_years, month_number, month_start


def volume_by(volume_facts: DataFrame, *group_keys: str) -> DataFrame:
    """Return the contact count (``total_registros``) and weighted volume (``volumen_total``) per group."""
    return volume_facts.groupBy(*group_keys).agg(
        count("*").alias("total_registros"),
        weighted_count("factor").alias("volumen_total"),
    )


def yearly_channel_volume(volume_facts: DataFrame, year: int) -> DataFrame:
    return volume_by(volume_facts.filter(in_years(col("call_date"), [year])), "canal")


def monthly_channel_trend(volume_facts: DataFrame) -> DataFrame:
    """Return each channel's monthly volume, share of the month, year-to-date total and prior-year volume."""
    dated_facts = volume_facts.filter(col("call_date").isNotNull())
    monthly_volume = dated_facts.groupBy(
        "canal", month_start("call_date").alias("month_start")
    ).agg(weighted_count("factor").alias("volume"))
    month_window = Window.partitionBy("month_start")
    ytd_window = Window.partitionBy("canal", F.year("month_start")).orderBy(
        "month_start"
    )
    prior_year_window = (
        Window.partitionBy("canal")
        .orderBy(month_number("month_start"))
        .rangeBetween(-12, -12)
    )
    return monthly_volume.select(
        "*",
        try_divide("volume", F.sum("volume").over(month_window)).alias("month_share"),
        F.sum("volume").over(ytd_window).alias("year_to_date"),
        F.max("volume").over(prior_year_window).alias("last_year_volume"),
    )


def monthly_interaction_cube(interactions: DataFrame) -> DataFrame:
    """Compute monthly counts by market, channel and handling label, including all subtotals.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4 for market, 2 for channel and 1 for label.

    A distinct count in a cube shuffles every ID once per grouping set. Most conversations fall in a single
    cell and their counts are additive, so only those spanning multiple cells need a distinct count.
    """
    dimensions = ("mercado", "channel_type", "is_human")
    group_keys = ("month_start", *dimensions)
    conversation_id = col("conversation_id")
    cell_counts = (
        interactions.withColumn("month_start", month_start("call_date"))
        .groupBy(*group_keys, conversation_id)
        .agg(
            count("*").alias("interactions"), count("entry_count").alias("categorised")
        )
    )
    is_multi_cell = (
        count("*").over(Window.partitionBy("month_start", conversation_id)) > 1
    )
    flagged = cell_counts.withColumn("spread_id", when(is_multi_cell, conversation_id))
    single_cell_count = count_if(conversation_id.isNotNull() & isnull("spread_id"))

    groupings = [
        ["month_start", *subset]
        for size in range(len(group_keys))
        for subset in combinations(dimensions, size)
    ]
    return flagged.groupingSets(groupings, *group_keys).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("interactions").alias("interactions"),
        (single_cell_count + count_distinct("spread_id")).alias("conversations"),
        F.sum("categorised").alias("categorised"),
    )
