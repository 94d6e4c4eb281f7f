"""Generate draft Spanish descriptions for catalog entries from their names and columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    desc,
    explode,
    format_string,
    get,
    least,
    length,
    lit,
    log1p,
    nullif,
    repeat,
    row_number,
    size,
    upper,
    when,
)

from contactloom.functions.aggregates import sorted_records
from contactloom.functions.table_ids import joined_table_id
from contactloom.functions.text import is_null_or_empty, strip, words
from contactloom.plans.joins import salted_join

MAX_LISTED_NAMES = 3
# Term frequency weight of a word in the table name relative to one in a column name.
NAME_WEIGHT = 3
# Stop words that describe a column's role or a table's processing stage rather than its subject.
ROLE_WORDS = """
    id codigo nombre tipo estado nota lista fecha hora total monto
    diario mensual historia resumen crudo limpio prueba del ano
""".split()
TIME_TYPES = ("DATE", "DATETIME", "TIMESTAMP")
NUMBER_TYPES = ("INTEGER", "INT64", "FLOAT", "FLOAT64", "NUMERIC", "BIGNUMERIC")


def _format_list_sentence(prefix: str, items: Column) -> Column:
    """Format the items as a sentence such as "Prefix a, b y c.", or return null if there are none."""
    count = size(items)
    leading_items = array_join(
        F.slice(items, 1, least(count - 1, lit(MAX_LISTED_NAMES))), ", "
    )
    overflow_text = format_string("%d más", count - MAX_LISTED_NAMES)
    last_item = when(count > MAX_LISTED_NAMES + 1, overflow_text).otherwise(
        get(items, count - 1)
    )
    list_text = concat_ws(" y ", nullif(leading_items, lit("")), last_item)
    return when(count > 0, format_string(f"{prefix} %s.", list_text))


def _extract_keywords(entries: DataFrame) -> DataFrame:
    """Return the top TF-IDF keywords for each entry without a description."""
    weighted_name = repeat(
        format_string("%s %s ", "short_name", "table_id"), NAME_WEIGHT
    )
    word = explode(words(concat_ws(" ", weighted_name, "schema_json.name"))).alias(
        "word"
    )
    term_frequencies = (
        entries.select("id", "undescribed", word)
        .filter((length("word") > 2) & ~col("word").isin(*ROLE_WORDS))
        .groupBy("id", "undescribed", "word")
        .agg(F.count("*").alias("uses"))
    )
    catalog_size = entries.agg(F.count("*")).scalar()
    document_frequencies = term_frequencies.groupBy("word").agg(
        F.count("*").alias("entries")
    )
    idf = document_frequencies.select(
        "word", log1p(catalog_size / col("entries")).alias("rarity")
    )
    tfidf_window = Window.partitionBy("id").orderBy(
        desc(col("uses") * col("rarity")), "word"
    )
    ranked = salted_join(
        term_frequencies.filter("undescribed"), idf, "word", "inner"
    ).withColumn("rank", row_number().over(tfidf_window))
    top_keywords = ranked.filter(col("rank") <= MAX_LISTED_NAMES)
    return top_keywords.groupBy("id").agg(
        sorted_records("rank", "word")["word"].alias("subjects")
    )


def suggest_descriptions(table_metadata: DataFrame) -> DataFrame:
    """Generate a ``suggested_description`` for each entry whose description is null or blank.

    The text lists the table name, its likely subjects, and its key, temporal and measure columns.
    """
    entries = table_metadata.withColumn(
        "undescribed", is_null_or_empty(strip("description"))
    )

    def is_key(column: Column) -> Column:
        return column["name"].rlike("(?i)(^|_)id(_|$)")

    def get_non_key_columns(types: tuple[str, ...]) -> Column:
        return F.filter(
            "schema_json",
            lambda column: upper(column["type"]).isin(*types) & ~is_key(column),
        )["name"]

    column_count = size("schema_json")
    count_text = when(
        column_count > 1, format_string("con %d columnas", column_count)
    ).when(column_count == 1, "con una columna")
    description = concat_ws(
        " ",
        format_string(
            "Tabla «%s» de %s, %s.",
            "short_name",
            joined_table_id(),
            count_text.otherwise("sin esquema"),
        ),
        _format_list_sentence("Reúne datos de", col("subjects")),
        _format_list_sentence(
            "Se identifica por", F.filter("schema_json", is_key)["name"]
        ),
        _format_list_sentence("Se fecha con", get_non_key_columns(TIME_TYPES)),
        _format_list_sentence("Mide", get_non_key_columns(NUMBER_TYPES)),
    )
    undescribed = entries.filter("undescribed").join(
        _extract_keywords(entries), "id", "left"
    )
    return undescribed.select(
        "id", "short_name", description.alias("suggested_description")
    )
