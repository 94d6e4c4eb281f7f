"""Truncate lineage through the shared checkpoint folder to limit recomputation after executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from contactloom.session import checkpoint_folder, scratch_folder
from contactloom.sources import files

_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``stage`` created in the block. Results must be written out before then."""
    folders: list[str] = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            file_system, path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, which unlike ``stage`` preserves partitioning and row order."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows as Parquet and read them back, giving the optimizer accurate size statistics."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    rows.write.parquet(folder)
    _staged_in_block.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_and_measure(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Stage the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    staged = stage(rows.observe(observation, *metric_exprs), label)
    return staged, observation.get


def stage_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    staged, metrics = stage_and_measure(rows, label, count=count("*"))
    return staged, metrics["count"]
