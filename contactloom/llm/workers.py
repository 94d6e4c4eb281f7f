"""Memory management for Python workers. Workers are reused, so memory retained by one task affects later tasks."""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Importing Spark, pandas and Arrow creates more objects than this, while a task retains far fewer.
LIBRARY_OBJECTS = 20_000
# Just under the largest block that glibc will keep for reuse.
HEAP_REUSE_BYTES = 30 * 1024 * 1024

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(work: BatchMap) -> BatchMap:
    """Wrap a ``mapInArrow`` function to release unused memory to the OS when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        # The system pool is backed by the C heap, which NumPy and the tokenizers use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def freeze_library_gc() -> None:
    """Exclude imported library objects from the garbage collection that runs after each task on this worker.

    Traversing these objects takes longer than a short task. Once they are frozen, this is a no-op.
    """
    if len(gc.get_objects()) > LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def reuse_freed_memory() -> None:
    """Make this worker reuse freed heap memory for new arrays instead of requesting pages from the OS.

    glibc retains free memory up to twice the largest block ever freed, so this allocates and frees an untouched block.
    """
    np.empty(HEAP_REUSE_BYTES, np.uint8)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value and its class definitions with cloudpickle. Each worker unpickles it once across tasks."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledValue:
    """Wrapper for a cloudpickle payload that unpickles directly to the original value."""

    data: bytes

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.data,)
