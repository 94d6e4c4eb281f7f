"""Mappings between warehouse type names and Spark types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, upper, when
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    Row,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

REPEATED = "REPEATED"
NULLABLE = "NULLABLE"
REQUIRED = "REQUIRED"
TEXT = "TEXT"

# Maps warehouse types to storage types for flat exports. Unlisted types are stored as text.
STORAGE_TYPES = {
    "STRING": "TEXT",
    "INTEGER": "BIGINT",
    "INT64": "BIGINT",
    "FLOAT": "DOUBLE PRECISION",
    "FLOAT64": "DOUBLE PRECISION",
    "BOOLEAN": "BOOLEAN",
    "BOOL": "BOOLEAN",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
    "DATETIME": "TIMESTAMP",
}

_SPARK_TYPES = {
    "TEXT": StringType(),
    "BIGINT": LongType(),
    "DOUBLE PRECISION": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}

_WAREHOUSE_TYPE_NAMES = (
    (IntegralType, "INTEGER"),
    (DecimalType, "NUMERIC"),
    (FractionalType, "FLOAT"),
    (BooleanType, "BOOLEAN"),
    (BinaryType, "BYTES"),
    (DateType, "DATE"),
    (TimestampNTZType, "DATETIME"),
    (TimestampType, "TIMESTAMP"),
    (AnsiIntervalType, "INTERVAL"),
    (VariantType, "JSON"),
    ((StructType, MapType), "RECORD"),
)


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, StructType, MapType, VariantType))


def spark_storage_type(type_name: str) -> DataType:
    """Return the Spark type used to store a warehouse type. The lookup is case-insensitive."""
    return _SPARK_TYPES[STORAGE_TYPES.get(type_name.upper(), TEXT)]


def storage_type(type_name: Column, mode: Column) -> Column:
    """Return the storage type name. Repeated columns are stored as JSON text regardless of element type."""
    type_map = create_map(
        *(lit(name) for pair in STORAGE_TYPES.items() for name in pair)
    )
    scalar_type = coalesce(try_element_at(type_map, upper(type_name)), lit(TEXT))
    return when(mode == REPEATED, TEXT).otherwise(scalar_type)


def warehouse_type(data_type: DataType) -> str:
    """Return the warehouse type name for a Spark type, using the element type for arrays."""
    if isinstance(data_type, ArrayType):
        return warehouse_type(data_type.elementType)
    return next(
        (
            name
            for spark_type, name in _WAREHOUSE_TYPE_NAMES
            if isinstance(data_type, spark_type)
        ),
        "STRING",
    )


def warehouse_mode(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType):
        return REPEATED
    return NULLABLE if field.nullable else REQUIRED


def warehouse_fields(schema: StructType) -> list[Row]:
    """Return the ``name``, ``type`` and ``mode`` of each top-level column in the catalog's format."""
    return [
        Row(
            name=field.name,
            type=warehouse_type(field.dataType),
            mode=warehouse_mode(field),
        )
        for field in schema
    ]


def quoted(name: str) -> str:
    """Quote a column or view name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
