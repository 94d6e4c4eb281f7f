"""Finding the conversations that source changes touch, in sources that record no arrival times.

A *ledger* holds a checksum per source, day and key, as of the last merge. The key is a feed row's id,
or a lookup row's queue. Checksums are sums of row hashes, so a new, corrected, withdrawn or repeated row
all change one, and the ledger is kept current by appending the differences.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, to_date

from contactloom.functions.text import strip
from contactloom.operators.interactions import ID
from contactloom.plans.joins import broadcast_if_small, union_by_name
from contactloom.plans.staging import stage_and_measure
from contactloom.rules import Rules
from contactloom.sources.schemas import FEED_IDS, FEED_TIMES, SCHEMAS
from contactloom.sources.stored import StoredTable
from contactloom.sources.tables import Tables

# The column of each lookup that names a queue or team, and the feed columns that it is matched with.
LOOKUP_KEYS = {"skills": "nombre_de_cola", "queue_country": "sagg"}
FEED_JOIN_KEYS = {"segments": "queue_name", "claims": "agent_group_name"}
MAX_PARTS = 16


class ChecksumLedger:
    """The ``parts`` of a table of checksums that belong to the last merge. Any others are from stopped runs."""

    def __init__(
        self, table: StoredTable, parts: Sequence[str], sources: Tables, rules: Rules
    ) -> None:
        self.table = table
        self.parts = list(parts)
        self.sources = sources
        self.rules = rules

    def record_all(self) -> list[str]:
        """Write the checksums of all sources, without a shuffle. Returns the parts of that ledger."""
        return [
            self._add_part(
                union_by_name(
                    *(self._checksums(name) for name in (*FEED_IDS, *LOOKUP_KEYS))
                )
            )
        ]

    def record(self, differences: DataFrame) -> list[str]:
        """Write the differences. Returns the parts of the ledger that includes them."""
        if len(self.parts) < MAX_PARTS:
            return [*self.parts, self._add_part(differences)]
        return [
            self.parts[0],
            self._add_part(
                differences.unionByName(self.table.read_parts(self.parts[1:]))
            ),
        ]

    def differences(self) -> tuple[DataFrame, DataFrame] | None:
        """The checksums that changed and the ids that this touches, or None if nothing did.

        Days are compared first, so only the keys of changed days are shuffled.
        """
        recorded = self.table.read_parts(self.parts).withColumn(
            "checksum", -col("checksum")
        )
        current = [self._checksums(name) for name in (*FEED_IDS, *LOOKUP_KEYS)]
        days = _find_checksum_mismatches(
            union_by_name(recorded, *current), "source", "day"
        ).collect()
        if not days:
            return None

        compared = []
        for name in sorted({row["source"] for row in days}):
            own = [row["day"] for row in days if row["source"] == name]
            day, dated = col("day"), [day for day in own if day]
            wanted = (
                day.between(min(dated), max(dated)) & day.isin(dated)
                if dated
                else lit(False)
            )
            both = self._checksums(name).unionByName(
                recorded.filter(col("source") == name)
            )
            compared.append(
                both.filter(wanted | day.isNull() if None in own else wanted)
            )
        is_lookup = col("source").isin(*LOOKUP_KEYS)
        changed = _find_checksum_mismatches(
            union_by_name(*compared), "source", "day", "key"
        )
        changed, measured = stage_and_measure(
            changed, "differences", lookups=count_if(is_lookup)
        )

        touched = [changed.filter(~is_lookup).select(col("key").alias(ID))]
        if measured["lookups"]:
            queues = broadcast_if_small(changed.filter(is_lookup).select("key"))
            for feed, column in FEED_JOIN_KEYS.items():
                users = self.sources[feed].join(
                    queues, strip(column) == col("key"), "left_semi"
                )
                touched.append(users.select(col(FEED_IDS[feed]).alias(ID)))
        return changed, union_by_name(*touched).distinct()

    def _checksums(self, name: str) -> DataFrame:
        # The hash skips nulls, so it is told where they are.
        hashed = [f"{column}, isnull({column})" for column in SCHEMAS[name]]
        if name in FEED_IDS:
            day = to_date(FEED_TIMES[name])
            key = col(FEED_IDS[name])
            # A row also counts as changed when the run date moves past it.
            hashed.append(f"{FEED_TIMES[name]} < DATE '{self.rules.run_date}'")
        else:
            day = lit(None).cast("date")
            key = strip(LOOKUP_KEYS[name])
        checksum = expr(f"bigint(hash({', '.join(hashed)})) AS checksum")
        return self.sources[name].select(
            lit(name).alias("source"), day.alias("day"), key.alias("key"), checksum
        )

    def _add_part(self, checksums: DataFrame) -> str:
        part = uuid.uuid4().hex
        self.table.replace_parts(
            checksums, part, stale=set(self.table.version().parts) - set(self.parts)
        )
        return part


def _find_checksum_mismatches(checksums: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        checksums.groupBy(*keys)
        .agg(F.sum("checksum").alias("checksum"))
        .filter("checksum != 0")
    )
