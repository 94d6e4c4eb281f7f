"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from contactloom.functions.conditions import all_of, fails
from contactloom.plans.staging import stage_and_count
from contactloom.session import shuffle_partitions

# Broadcast threshold in on-disk bytes. The in-memory size is several times larger.
BROADCAST_BYTES = 8 * 1024 * 1024
# Inputs below this size fit in one task regardless of skew, so hot key detection is skipped.
SKEW_FREE_BYTES = 4 * 1024 * 1024
# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLE = 0.002
# A join key that produces more output rows than this is split across several tasks.
PAIRS_PER_TASK = 2_000_000
# Bloom filter size in 64-bit words, which bounds its broadcast. Key sets over the byte limit would saturate it.
FILTER_WORDS = 2**21
MAX_BLOOM_KEY_BYTES = 512 * 1024 * 1024
# The size that Spark assumes for a table without statistics.
UNKNOWN_BYTES = 2**63 - 1

SALT_COLUMN = "join_salt"
PRESENT_COLUMN = "join_present"
WORD = "filter_word"
BLOOM_BITS_COLUMN = "filter_bits"
BLOOM_CANDIDATE_COLUMN = "filter_suspect"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if a size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the plan's source tables, unaffected by joins, or None if any size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return total if total < UNKNOWN_BYTES else None


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``. Larger tables are shuffled as usual."""
    return broadcast(rows) if estimated_bytes(rows) <= max_bytes else rows


def hot_keys(rows: DataFrame, key: str) -> list:
    """Use a sample to find the values of ``key``, including null, with more rows than an average partition.

    The result only affects how ``salted_join`` partitions rows, never which rows it returns. There are
    fewer hot keys than partitions, which bounds the data collected to the driver.
    """
    keys_df = rows.select(key)
    if estimated_bytes(keys_df) <= SKEW_FREE_BYTES:
        return []
    counts = (
        keys_df.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(key)
        .agg(count("*").alias("sampled"))
    )
    avg_partition_rows = counts.agg(F.sum("sampled")).scalar() / shuffle_partitions(
        rows.sparkSession
    )
    threshold = greatest(avg_partition_rows, lit(HOT_KEY_ROWS * HOT_KEY_SAMPLE))
    return [row[key] for row in counts.filter(col("sampled") > threshold).collect()]


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str,
    hot: Sequence | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left or full many-to-one join, salting hot keys. ``one`` must be unique on ``key``.

    Adaptive query execution (AQE) cannot split a hot key in a full join or in a join that reuses an
    aggregate's partitioning. Hot key rows are salted by input partition, which also spreads exact duplicates,
    and the matching row of ``one`` is replicated for every salt. Without hot keys this is a plain join.
    If given, ``condition`` restricts which rows of ``many`` can match. Each ``hot`` key must have such a row.
    """
    hot = (
        hot_keys(many if condition is None else many.filter(condition), key)
        if hot is None
        else hot
    )
    hot_values = [value for value in hot if value is not None]
    if None in hot and how != "inner":
        # Null keys never match, so those rows bypass the join.
        joined = salted_join(
            many.filter(isnotnull(key)), one, key, how, hot_values, condition
        )
        return union_by_name(joined, many.filter(isnull(key)))
    if not hot_values:
        return _join_on(many, one, [key], how, condition)

    num_salts = shuffle_partitions(many.sparkSession)
    is_hot = col(key).isin(hot_values)
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted = many.withColumns({SALT_COLUMN: salt, PRESENT_COLUMN: lit(True)})
    joined = _join_on(
        salted,
        one.withColumn(SALT_COLUMN, explode(all_salts)),
        [key, SALT_COLUMN],
        how,
        condition,
    )
    # Every hot key occurs in ``many``, so drop replicas with unused salts rather than return them as unmatched.
    return joined.filter(isnotnull(PRESENT_COLUMN) | fails(is_hot)).drop(
        SALT_COLUMN, PRESENT_COLUMN
    )


def lookup_join(
    many: DataFrame, one: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key. Broadcast it if small, otherwise use a salted join."""
    if estimated_bytes(one) <= BROADCAST_BYTES:
        return many.join(broadcast(one), key, how)
    return salted_join(many, one, key, how)


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    aliases = {key: f"other_{key}" for key in keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), keys_match & condition, how)
    return joined.withColumns(
        {key: coalesce(key, alias) for key, alias in aliases.items()}
    ).drop(*aliases.values())


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, salting keys with high fan-out.

    AQE detects skew from a join's input size, so it misses keys whose few input rows produce very many
    output rows. For those keys, the left rows are salted and the right rows are replicated for every salt.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    counts = [
        df.groupBy(key).agg(count("*").alias(name))
        for name, df in (("lefts", left), ("rights", right))
    ]
    salts_needed = least(
        ceil(col("lefts") / PAIRS_PER_TASK * col("rights")), lit(num_partitions)
    ).alias("shares")
    skewed_keys, skewed_count = stage_and_count(
        counts[0].join(counts[1], key).select(key, salts_needed).filter("shares > 1"),
        "hubs",
    )
    if not skewed_count:
        return left.join(right, key)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(broadcast_if_small(skewed_keys), key, "left").withColumn(
            SALT_COLUMN, salt
        )
        return salted.drop("shares").repartition(num_partitions, key, SALT_COLUMN)

    num_salts = coalesce("shares", lit(1))
    salted_left = add_salt(left, pmod(xxhash64(*left.columns), num_salts))
    return salted_left.join(
        add_salt(right, explode(sequence(lit(0), num_salts - 1))), [key, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join using null-safe equality on the join keys."""
    aliases = {key: f"other_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality.

    If ``keys`` is too large to broadcast, Spark would shuffle all rows. A fixed-size Bloom filter is
    broadcast instead, and only the candidate matches are shuffled for the exact join.
    """
    if not _needs_bloom_filter(rows, keys):
        return join_null_safe(rows, broadcast_if_small(keys), keys.columns, "left_semi")
    return _join_bloom_candidates(mark_bloom_candidates(rows, keys), keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``, using the same strategy as ``semi_join``."""
    if not _needs_bloom_filter(rows, keys):
        return join_null_safe(rows, broadcast_if_small(keys), keys.columns, "left_anti")
    flagged = mark_bloom_candidates(rows, keys)
    return (
        flagged.filter(~col(BLOOM_CANDIDATE_COLUMN))
        .drop(BLOOM_CANDIDATE_COLUMN)
        .unionByName(_join_bloom_candidates(flagged, keys, "left_anti"))
    )


def _needs_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    # Spark's hashes depend on the data type, so the key types must match on both sides.
    types_match = rows.select(keys.columns).dtypes == keys.dtypes
    return (
        types_match and BROADCAST_BYTES < estimated_bytes(keys) <= MAX_BLOOM_KEY_BYTES
    )


def _join_bloom_candidates(flagged: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Make the join keys depend on the filter, or Spark pushes the semi or anti join below it and shuffles all rows.
    candidates = flagged.filter(BLOOM_CANDIDATE_COLUMN).withColumns(
        {key: when(col(BLOOM_CANDIDATE_COLUMN), col(key)) for key in keys.columns}
    )
    return join_null_safe(
        candidates.drop(BLOOM_CANDIDATE_COLUMN), keys, keys.columns, how
    )


def mark_bloom_candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``BLOOM_CANDIDATE_COLUMN``, true for every row that matches ``keys`` and for a few false positives.

    Only a fixed-size Bloom filter is broadcast, and ``rows`` is not shuffled. Both sides must have
    the columns of ``keys`` with the same data types.
    """
    # The low bits of a key's hash select a word, and the high bits select three bit positions in that word.
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58))
    one = lit(1).cast("long")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias(WORD)).agg(
        bit_or(mask).alias(BLOOM_BITS_COLUMN)
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col(WORD), "left")
    return joined.withColumn(
        BLOOM_CANDIDATE_COLUMN, col(BLOOM_BITS_COLUMN).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(WORD, BLOOM_BITS_COLUMN)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
