"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from contactloom.session import shuffle_partitions

COPIES_PER_BLOCK = 10_000


def expand_copies(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, then drop that column. Counts must be positive.

    To avoid skew, rows with very large counts are first split into blocks that are distributed across partitions.
    """
    count = col(count_column)
    block_offset = col("block")
    blocks = (
        df.filter(count > COPIES_PER_BLOCK)
        .withColumn(
            "block", explode(sequence(lit(0), count - 1, lit(COPIES_PER_BLOCK)))
        )
        .repartition(shuffle_partitions(df.sparkSession), block_offset)
        .withColumn(count_column, least(count - block_offset, lit(COPIES_PER_BLOCK)))
        .drop("block")
    )
    all_blocks = df.filter(count <= COPIES_PER_BLOCK).unionByName(blocks)
    return all_blocks.withColumn(count_column, explode(sequence(lit(1), count))).drop(
        count_column
    )
