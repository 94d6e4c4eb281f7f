"""Schema-agnostic table operators."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from contactloom.functions.text import json_text
from contactloom.functions.times import in_month
from contactloom.functions.types import (
    is_nested,
    quoted,
    spark_storage_type,
    warehouse_fields,
)

SAMPLE_ROWS = 1000
PREVIEW_ROWS = 50
FAILED_VALUES = "failed_values"
FAILURES = "array<struct<column_name: string, original_text: string>>"

_NUMBERS = (NumericType, BooleanType)
_TIMES = (DateType, TimestampType, TimestampNTZType)
_DIRECT_CASTS = ((_NUMBERS, _NUMBERS), (_TIMES, _TIMES), (TimestampType, NumericType))


def take_sample(df: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """Return up to ``size`` rows as a preview. These are the cheapest rows to read, not a random sample."""
    return df.limit(size)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style UPDATE: column types are preserved, and assignments are evaluated on the original row."""
    fields = {field.name.lower(): field for field in df.schema}
    if unknown := [name for name in assignments if name.lower() not in fields]:
        raise ValueError(f"Cannot update unknown columns: {', '.join(unknown)}.")
    updates = {}
    for name, value in assignments.items():
        field = fields[name.lower()]
        updates[field.name] = when(condition, value.cast(field.dataType)).otherwise(
            col(quoted(field.name))
        )
    return df.withColumns(updates)


def with_distinct_names(df: DataFrame) -> DataFrame:
    """Rename duplicate columns to ``name_2``, ``name_3`` and so on, comparing names case-insensitively."""
    original = {name.lower() for name in df.columns}
    new_names = {}
    for name in df.columns:
        suffixed = (
            f"{name}_{suffix}"
            for suffix in count(2)
            if f"{name}_{suffix}".lower() not in original
        )
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate.lower() not in new_names
        )
        new_names[unique_name.lower()] = unique_name
    return df.toDF(*new_names.values())


def to_storage_types(
    df: DataFrame, schema: Mapping[str, str] | None = None, lenient: bool = False
) -> DataFrame:
    """Serialize nested columns to JSON strings, and cast the columns in ``schema`` to their storage types.

    ``schema`` maps column names to warehouse type names. Timezone-aware timestamps are stored in UTC. A
    failed cast raises an error unless ``lenient`` is set, in which case the value becomes null and is recorded
    with its ``column_name`` and ``original_text`` in an added ``failed_values`` column.
    """
    schema = schema or {}
    if unknown := [name for name in schema if name not in df.columns]:
        raise ValueError(
            f"The declared schema names unknown columns: {', '.join(unknown)}."
        )

    output_columns, failures = [], []
    for field in df.schema:
        value = col(quoted(field.name))
        source_type = field.dataType
        if is_nested(source_type):
            value = json_text(value)
        elif field.name in schema:
            target_type = spark_storage_type(schema[field.name])
            if source_type == TimestampType() and not isinstance(
                target_type, NumericType
            ):
                since_epoch = unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
                value = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
            original = value
            value = (
                _try_cast(value, source_type, target_type)
                if lenient
                else value.cast(target_type)
            )
            failure = struct(lit(field.name), original.cast("string"))
            failures.append(when(original.isNotNull() & value.isNull(), failure))
        elif source_type == NullType():
            value = value.cast("string")
        output_columns.append(value.alias(field.name))
    failure_columns = (
        [array_compact(array(*failures).cast(FAILURES)).alias(FAILED_VALUES)]
        if lenient
        else []
    )
    return df.select(*output_columns, *failure_columns)


def _try_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast to ``target``, returning null on failure. Spark rejects some type pairs, so those are cast via string."""
    is_direct = any(
        isinstance(source, sources) and isinstance(target, targets)
        for sources, targets in _DIRECT_CASTS
    )
    return (value if is_direct else value.cast("string")).try_cast(target)


def head_and_tail(
    df: DataFrame, order_by: Sequence[str], size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first and last ``size`` rows, labelled by ``preview`` and numbered by ``row_no`` in ascending order.

    Each task keeps only its local top N rows, which avoids a full sort or shuffle of the table.
    """
    first = df.orderBy(*order_by).limit(size).withColumn("preview", lit("first"))
    last = (
        df.orderBy(*map(desc, order_by)).limit(size).withColumn("preview", lit("last"))
    )
    row_no = row_number().over(Window.partitionBy("preview").orderBy(*order_by))
    return first.union(last).select(
        "preview", row_no.alias("row_no"), *map(quoted, df.columns)
    )


def count_loaded_rows(
    df: DataFrame, time_column: str, year: int, month: int
) -> DataFrame:
    """Return one row with the table's ``total_rows`` and the ``month_rows`` in the given calendar month."""
    is_in_month = in_month(col(quoted(time_column)), year, month)
    return df.agg(
        F.count("*").alias("total_rows"), count_if(is_in_month).alias("month_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per top-level column with its warehouse type, row count and null count, in a single scan."""
    profiles = [
        struct(
            lit(position).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.type).alias("type_name"),
            lit(field.mode).alias("mode"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count({quoted(field.name)}) AS null_count"),
        )
        for position, field in enumerate(warehouse_fields(df.schema), start=1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))
