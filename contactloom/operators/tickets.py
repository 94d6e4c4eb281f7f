"""Filter support ticket records to valid customer cases, and aggregate them to one interaction per ticket."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, upper, when

from contactloom.functions.aggregates import latest_non_null, sorted_set
from contactloom.functions.conditions import all_of, any_of
from contactloom.functions.times import in_window, in_years, seconds_between
from contactloom.rules import (
    BRAZIL,
    CASES,
    HUMAN,
    NO_VENDOR,
    OTHER_MARKETS,
    PORTUGUESE,
    Rules,
)


@dataclass(frozen=True)
class ClaimFilter:
    """A predicate that a record must satisfy. It is never true if any of its ``columns`` is null."""

    columns: tuple[str, ...]
    passes: Column


def claim_filters(rules: Rules, open_ended: bool = False) -> list[ClaimFilter]:
    """Return the filters in reporting order. ``open_ended`` accepts any date on or after the window start."""
    ticket_rules = rules.tickets
    created = col("created_dt")
    team = col("agent_group_name")
    form = upper("contact_form_name")
    in_period = (
        in_window(created, rules.window_start, None)
        if open_ended
        else in_years(created, ticket_rules.years)
    )
    is_split = any_of(
        col("tag_list").like(pattern) for pattern in ticket_rules.split_tag_patterns
    )
    is_internal = any_of(
        upper(team).contains(word) for word in ticket_rules.internal_team_words
    )
    exceeds_min_duration = (
        seconds_between(created, col("solved_dt")) > ticket_rules.min_seconds_open
    )
    is_eligible_form = when(
        team == ticket_rules.exception_team, form == ticket_rules.exception_form
    ).when(team.isNotNull(), ~form.isin(*ticket_rules.excluded_forms))
    return [
        ClaimFilter(("created_dt",), in_period),
        ClaimFilter(("tag_list",), ~is_split),
        ClaimFilter(("agent_name",), upper("agent_name") != ticket_rules.system_agent),
        ClaimFilter(
            ("subject_desc",),
            ~upper("subject_desc").contains(ticket_rules.test_subject),
        ),
        ClaimFilter(("agent_group_name",), ~is_internal),
        ClaimFilter(("created_dt", "solved_dt"), exceeds_min_duration),
        ClaimFilter(("agent_group_name", "contact_form_name"), is_eligible_form),
    ]


def select_claims(
    claims: DataFrame, rules: Rules, open_ended: bool = False
) -> DataFrame:
    """Select the records that pass every filter, deriving ``market_code`` from their language."""
    market = when(col("language_name").startswith(PORTUGUESE), BRAZIL).otherwise(
        OTHER_MARKETS
    )
    return claims.filter(
        all_of(claim_filter.passes for claim_filter in claim_filters(rules, open_ended))
    ).select(
        "ticket_id",
        "created_dt",
        "solved_dt",
        "agent_group_name",
        "factory_name",
        market.alias("market_code"),
        "contact_form_name",
        "agent_name",
        "subject_desc",
        "tag_list",
        "claim_ai_typification",
        "claim_ai_subtypification",
    )


def roll_up_tickets(selected_claims: DataFrame) -> DataFrame:
    """Aggregate to one interaction per ticket, with its earliest date, teams, vendors and latest non-null labels."""
    return selected_claims.groupBy(col("ticket_id").alias("conversation_id")).agg(
        to_date(F.min("created_dt")).alias("call_date"),
        sorted_set("agent_group_name").alias("skill_name"),
        sorted_set(coalesce("factory_name", lit(NO_VENDOR))).alias("factory_name"),
        latest_non_null("market_code", "created_dt").alias("market_code"),
        lit(CASES).alias("channel_type"),
        latest_non_null("claim_ai_typification", "created_dt").alias("cat_bot"),
        lit(HUMAN).alias("is_human"),
        latest_non_null("claim_ai_subtypification", "created_dt").alias("cat_pca"),
    )
