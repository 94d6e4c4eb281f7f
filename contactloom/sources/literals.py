"""Build small DataFrames from driver-side records, such as a job's result."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with ``records`` embedded as a literal in the plan, to avoid starting a Python worker.

    Columns missing from a record are null.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = from_json(lit(json.dumps(list(records))), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(rows))
