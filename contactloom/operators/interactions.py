"""Build the interaction table: agent calls, bot sessions and tickets in one nested schema, with a market.

Two versions are in use, and they produce different rows:

========================  =================================  =====================================
Topic                     v1                                 v2
========================  =================================  =====================================
Bot rows                  each contained row counts          pre-aggregated to one row per day
Bot channels              voice and messaging                all
Messaging bot plus agent  two rows                           one row, handled by both
A conversation's market   from any of its bot rows           from inbound rows in the window
Bot rows on several days  no effect on the legs              every leg is listed once per day
Tickets                   from the configured years          from the window start, open-ended
Post-call categories      never for tickets                  also for tickets with a matching id
An empty market code      treated as a known market          falls back to the queue's country
``skill_lookup`` numbers  integers                           strings, with ``aht`` as a double
========================  =================================  =====================================

Each version is a single query plan. Legs, markets and analyses are aggregated per conversation before they
are joined, and the joins reuse that partitioning, so the nested rows are not shuffled again. Only v1's bot
rows are not pre-aggregated. A large bot table is therefore sampled for hot keys first, and those are salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    upper,
    when,
)

from contactloom.functions.conditions import any_of
from contactloom.functions.text import is_null_or_empty
from contactloom.operators import bots, legs, post_call, tickets
from contactloom.plans.joins import (
    broadcast_if_small,
    hot_keys,
    salted_join,
    union_by_name,
)
from contactloom.rules import (
    BOTH,
    BRAZIL,
    HUMAN,
    NOT_HUMAN,
    OTHER_MARKETS,
    VOICE,
    Rules,
)
from contactloom.sources.tables import Tables

INPUTS = ("segments", "skills", "bot_sessions", "post_call", "claims", "queue_country")
ID = "conversation_id"
LEG_ARRAYS = ("skill_name", "factory_name", "aht_by_skill", "skill_lookup")
BOT_COLUMNS = (ID, "call_date", "market_code", "channel_type", "cat_bot")
CONTACT_COLUMNS = (
    ID,
    "call_date",
    "skill_name",
    "factory_name",
    "market_code",
    "channel_type",
    "cat_bot",
    "is_human",
    "skill_lookup",
)

# The narrower arrays that ``split_skill_lookup`` projects from the 14 fields of a leg.
LOOKUP_GROUPS = {
    "skill_lookup": ("skill_name", "bp_executive_num", "aht"),
    "skill_lookup_area": ("canal_de_atencion", "departamento_sag", "division"),
    "skill_lookup_queue": ("fabrica_dic", "id_cola", "cola_con_demanda"),
    "skill_lookup_team": ("jefatura", "subgerente", "gerencia", "script", "id_script"),
}


class Variant(StrEnum):
    V1 = "v1"
    V2 = "v2"


TABLE_COLUMNS = {
    Variant.V1: (
        *CONTACT_COLUMNS,
        "cat_pca",
        "second_category",
        "third_category",
        "all_agents",
        "mercado",
    ),
    Variant.V2: (
        ID,
        "call_date",
        "skill_name",
        "factory_name",
        "channel_type",
        "cat_bot",
        "is_human",
        "skill_lookup",
        "second_category",
        "third_category",
        "all_agents",
        "cat_pca",
        "mercado",
        "market_code",
    ),
}


def _to_v2_arrays(conversations: DataFrame) -> DataFrame:
    """Convert the leg arrays to the v2 format: numbers as strings, and each leg repeated per day with bot rows."""
    fields = ", ".join(
        f"{name}: {'double' if name == 'aht' else 'string'}"
        for name in legs.LOOKUP_FIELDS
    )
    converted = conversations.withColumn(
        "skill_lookup", col("skill_lookup").cast(f"array<struct<{fields}>>")
    )
    num_days = coalesce("bot_rows", lit(1)).cast("int")

    def repeat_per_day(array_column: str) -> Column:
        repeated = flatten(
            transform(array_column, lambda element: array_repeat(element, num_days))
        )
        return when(num_days > 1, repeated).otherwise(col(array_column))

    arrays = {name: repeat_per_day(name) for name in LEG_ARRAYS}
    return converted.withColumns(
        {**arrays, "skill_count": col("skill_count") * num_days}
    )


def reconcile(
    conversations: DataFrame,
    sessions: DataFrame,
    hot_ids: Sequence | None = None,
    match_filter: Column | None = None,
) -> DataFrame:
    """Full outer join agent conversations with contained bot sessions, and label who handled each contact.

    If ``match_filter`` is given, only sessions that satisfy it can match. Shared columns are coalesced,
    preferring the agent's value. The single row that aggregates all legs with a null id is not an agent
    contact, and is not labelled human.
    """
    agent_side = conversations.withColumnRenamed("message_type", "channel_type")
    shared = [
        name for name in sessions.columns if name in agent_side.columns and name != ID
    ]
    flagged = (
        sessions
        if match_filter is None
        else sessions.withColumn("may_match", match_filter)
    )
    bot_side = flagged.withColumnsRenamed({name: f"bot_{name}" for name in shared})
    joined = salted_join(
        bot_side.withColumn("by_bot", lit(True)),
        agent_side.withColumn("by_agent", col(ID).isNotNull()),
        ID,
        "full",
        hot_ids,
        None if match_filter is None else col("may_match"),
    )
    label = (
        when(col("by_agent") & col("by_bot"), BOTH)
        .when(col("by_agent"), HUMAN)
        .otherwise(NOT_HUMAN)
    )
    coalesced = joined.withColumns(
        {"is_human": label, **{name: coalesce(name, f"bot_{name}") for name in shared}}
    )
    return coalesced.drop(
        "by_agent", "by_bot", "may_match", *(f"bot_{name}" for name in shared)
    )


def assign_market(
    rows: DataFrame, queue_country: DataFrame, variant: Variant = Variant.V1
) -> DataFrame:
    """Add ``mercado``: Brazil, the main queue's ``country`` if the market is unknown, or else ``OTHER_MARKETS``.

    The join requires an exact queue name match, and duplicate names in the lookup produce duplicate rows.
    """
    is_unknown = (
        col("market_code").isNull()
        if variant == Variant.V1
        else is_null_or_empty("market_code")
    )
    market = when(col("market_code") == BRAZIL, BRAZIL).when(
        is_unknown, upper("country")
    )
    joined = rows.join(
        broadcast_if_small(queue_country), col("main_skill") == col("sagg"), "left"
    )
    return joined.withColumn("mercado", coalesce(market, lit(OTHER_MARKETS))).drop(
        "sagg"
    )


def backfill_market(rows: DataFrame) -> DataFrame:
    """Fill null market codes from ``mercado``. Empty strings are left unchanged."""
    return rows.withColumn("market_code", coalesce("market_code", "mercado"))


@dataclass(frozen=True)
class InteractionPlan:
    """The stages of one version of the interaction table, as lazy DataFrames.

    Besides the published columns, stages include ``main_skill``, ``skill_count`` and ``entry_count``: the
    first element and the sizes of the arrays. With ``nested=False``, the plan keeps these summaries and drops
    the leg and analysis arrays. This avoids collecting arrays per conversation, so reports should use it.
    """

    tables: Tables
    rules: Rules
    variant: Variant = Variant.V1
    nested: bool = True

    def conversations(self) -> DataFrame:
        """Return one row per agent-handled conversation, plus one per leg with a placeholder id."""
        return union_by_name(self._real_conversations(), *self._stray_legs())

    def analyses(self) -> DataFrame:
        """Return one row per conversation with post-call categories, plus one per analysis with a placeholder id."""
        if not self.rules.placeholder_ids:
            return self._real_analyses()
        placeholders = post_call.select_analyses(
            self.tables["post_call"], self.rules
        ).filter(self._is_placeholder())
        return self._real_analyses().unionByName(
            self._shaped(post_call.roll_up_per_analysis(placeholders))
        )

    def tickets(self) -> DataFrame:
        """Return one row per eligible ticket."""
        open_ended = self.variant == Variant.V2
        return tickets.roll_up_tickets(
            tickets.select_claims(self.tables["claims"], self.rules, open_ended)
        )

    def contacts(self, analyses: DataFrame | None = None) -> DataFrame:
        """Return calls and bot sessions, labelled by who handled them and left joined to ``analyses`` if given.

        The analyses are joined to each side first, while it is still partitioned by conversation.
        """

        def join_analyses(rows: DataFrame, hot_ids: Sequence | None) -> DataFrame:
            return (
                rows
                if analyses is None
                else salted_join(rows, analyses, ID, "left", hot_ids)
            )

        conversations = join_analyses(self._real_conversations(), hot_ids=[])
        placeholders = [
            df.withColumnRenamed("message_type", "channel_type").withColumn(
                "is_human", lit(HUMAN)
            )
            for df in self._stray_legs()
        ]
        if self.variant == Variant.V2:
            # Each conversation has at most one row per day, so there are no hot keys.
            daily = bots.select_contained_daily_sessions(self._bot_days())
            return union_by_name(
                reconcile(conversations, join_analyses(daily, hot_ids=[]), hot_ids=[]),
                *placeholders,
            )

        contained = bots.select_contained_sessions(
            self.tables["bot_sessions"], self.rules
        ).select(*BOT_COLUMNS)
        is_voice = col("channel_type") == VOICE
        hot_contacts = hot_keys(
            contained.select(struct(ID, is_voice).alias("contact")), "contact"
        )
        hot_calls, hot_chats = (
            [id for id, voice in hot_contacts if voice == flag]
            for flag in (True, False)
        )
        # Messaging sessions never match an agent. They go through the join to save a scan, unless their id is hot.
        is_hot_chat = ~is_voice & any_of(col(ID).eqNullSafe(id) for id in hot_chats)
        calls = reconcile(
            conversations,
            join_analyses(contained.filter(~is_hot_chat), hot_calls),
            hot_calls,
            is_voice,
        )
        if not hot_chats:
            return union_by_name(calls, *placeholders)
        chats = join_analyses(contained.filter(is_hot_chat), hot_chats).withColumn(
            "is_human", lit(NOT_HUMAN)
        )
        return union_by_name(calls, chats, *placeholders)

    def unified(self) -> DataFrame:
        """Union contacts and tickets, with their post-call categories but before market assignment."""
        analyses = self._real_analyses()
        cases = self.tickets().withColumns(
            {
                "main_skill": get("skill_name", 0),
                "skill_count": size("skill_name"),
                "is_ticket": lit(True),
            }
        )
        if self.variant == Variant.V2:
            cases = cases.join(analyses, ID, "left")
        combined = union_by_name(
            self.contacts(analyses).withColumn("is_ticket", lit(False)), cases
        )
        return self._shaped(
            combined.withColumn("cat_pca", coalesce("cat_pca", "first_category"))
        )

    def rows(self) -> DataFrame:
        """Return the rows of the interaction table, with markets assigned and backfilled."""
        return backfill_market(
            assign_market(self.unified(), self.tables["queue_country"], self.variant)
        )

    def _real_conversations(self) -> DataFrame:
        # Building a nested row requires a conversation's legs to be in one partition. Repartitioning
        # before the queue lookup's attributes are joined shuffles about a third of the bytes.
        segments = self.tables["segments"].filter(~self._is_placeholder())
        selected = legs.select_legs(segments, self.rules, by_conversation=self.nested)
        rollup = legs.roll_up_conversations(
            legs.enrich_legs(selected, self.tables["skills"])
        )
        if self.variant == Variant.V1:
            return self._shaped(
                rollup.join(
                    bots.market_per_conversation(self.tables["bot_sessions"]),
                    ID,
                    "left",
                )
            )
        return self._shaped(
            _to_v2_arrays(
                rollup.join(bots.market_per_conversation(self._bot_days()), ID, "left")
            )
        )

    def _real_analyses(self) -> DataFrame:
        selected = post_call.select_analyses(
            self.tables["post_call"], self.rules
        ).filter(~self._is_placeholder())
        return self._shaped(post_call.roll_up_analyses(selected))

    def _bot_days(self) -> DataFrame:
        return bots.roll_up_daily_sessions(self.tables["bot_sessions"], self.rules)

    def _is_placeholder(self) -> Column:
        return any_of(
            col(ID).eqNullSafe(placeholder)
            for placeholder in self.rules.placeholder_ids
        )

    def _stray_legs(self) -> list[DataFrame]:
        """Return legs with placeholder ids as single-leg conversations, or ``[]`` if no such ids are configured."""
        if not self.rules.placeholder_ids:
            return []
        selected = legs.select_legs(self.tables["segments"], self.rules).filter(
            self._is_placeholder()
        )
        rollup = legs.roll_up_conversations(
            legs.enrich_legs(selected, self.tables["skills"]), each_leg_apart=True
        )
        if self.variant == Variant.V2:
            rollup = _to_v2_arrays(rollup.withColumn("bot_rows", lit(1)))
        return [self._shaped(rollup)]

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.nested
            else rows.drop(*LEG_ARRAYS, "bp_executive_num", "all_agents")
        )


def build_interactions(
    tables: Tables, rules: Rules, variant: Variant = Variant.V1
) -> DataFrame:
    """Build the interaction table with its published schema. ``conversation_id`` is not a unique key."""
    return (
        InteractionPlan(tables, rules, variant).rows().select(*TABLE_COLUMNS[variant])
    )


def with_array_summaries(interactions: DataFrame) -> DataFrame:
    """Add the array summary columns to a stored interaction table, so reports do not have to rebuild it."""
    return interactions.withColumns(
        {
            "main_skill": get("skill_name", 0),
            "skill_count": array_size("skill_name"),
            "entry_count": array_size("all_agents.agent_id"),
        }
    )


def split_skill_lookup(rows: DataFrame) -> DataFrame:
    """Split the wide ``skill_lookup`` into four parallel arrays of leg, area, queue and team fields."""
    group_exprs = [
        f"transform(skill_lookup, leg -> struct({', '.join(f'leg.{field}' for field in fields)})) AS {name}"
        for name, fields in LOOKUP_GROUPS.items()
    ]
    position = rows.columns.index("skill_lookup")
    return rows.selectExpr(
        *rows.columns[:position], *group_exprs, *rows.columns[position + 1 :]
    )
