"""Read and write token ids as ORC files, sorted by document id.

Each document is one row with an array of token ids, which ORC stores with integer run-length encoding.
Stripes are read in parallel. A filter on ``doc_id`` prunes files, stripes and row groups using their
statistics, row indexes and Bloom filters. The output directory contains:

- ``shards/``: one ORC file per ``doc_id`` range. Each row records its token offset within the shard.
- ``manifest/``: one row per shard with its start offset in the corpus. It is written last, so
  incomplete output cannot be read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from contactloom.llm.texts import to_list_array, iter_text_slices
from contactloom.llm.tokens import ENCODING_BYTES, Encoder, Vocabulary, sanitize_utf8
from contactloom.plans.joins import broadcast_if_small, scanned_bytes
from contactloom.plans.ordering import MAX_SORTED_PARTITIONS
from contactloom.session import shuffle_partitions

SHARD_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    # One file per shard. By default, the shard count is derived from the input file size.
    shards: int | None = None
    input_bytes_per_shard: int = 32 * 1024 * 1024
    stripe_bytes: int = 32 * 1024 * 1024
    rows_per_index_entry: int = 1000
    # Rows are large, so the writer must check the stripe size more often than it does by default.
    rows_per_memory_check: int = 256
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def shard_count(self, documents: DataFrame) -> int:
        """At least one shard per core. An input of unknown size gets the session's shuffle partitions."""
        spark = documents.sparkSession
        input_bytes = scanned_bytes(documents)
        estimated_shards = (
            shuffle_partitions(spark)
            if input_bytes is None
            else input_bytes // self.input_bytes_per_shard
        )
        return min(
            self.shards or max(estimated_shards, spark.sparkContext.defaultParallelism),
            MAX_SORTED_PARTITIONS,
        )

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_memory_check,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document in full, append the EOS token, and write to ``path`` without overwriting.

    Null or empty text produces only the EOS token. All rows are written, including duplicates, sorted by
    ``doc_id`` (nulls first) and then by text hash. A skewed ``doc_id`` can span several shards, even if its
    rows are identical. Empty input produces a readable, empty dataset.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for texts, batch in iter_text_slices(batches, ENCODING_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids, offsets = encoder.encode(texts)
            metadata = {
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **metadata,
                    "ids": to_list_array(ids.view(np.int32), offsets),
                }
            )
            tokens_written += len(ids)

    spark = documents.sparkSession
    # Sort before encoding; otherwise, sampling for range partitioning would run the tokenizer twice.
    sorted_documents = (
        sanitize_utf8(documents)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(
            layout.shard_count(documents), "doc_id", "text_hash", "origin"
        )
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text", spark_partition_id().alias("shard"))
    )
    sorted_documents.mapInArrow(encode_partition, SHARD_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/shards")

    doc_id_bounds = [
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    ]
    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(*doc_id_bounds, F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("shard_start", shard_start).write.orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` and global token offset ``start``, without a shuffle."""
    shard_starts = broadcast_if_small(
        spark.read.orc(f"{path}/manifest").select("shard", "shard_start")
    )
    joined = _read_shards(spark, path).join(shard_starts, "shard")
    return joined.selectExpr("doc_id", "shard_start + shard_offset AS start", "ids")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")
