"""Retrieve relevant tables for a query-drafting assistant, since a large catalog does not fit in a prompt."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log1p,
    row_number,
    size,
)

from contactloom.catalog.browse import build_prompt_blocks
from contactloom.functions.text import words
from contactloom.plans.joins import salted_join
from contactloom.plans.staging import stage_and_measure

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def rank_relevant_tables(
    table_metadata: DataFrame, query_text: str, top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` entries for a free-text query, ranked by BM25, each with its prompt text.

    Matches against each entry's names, description, tags and column names, ignoring case and accents.
    """
    document = concat_ws(
        " ",
        "short_name",
        "dataset_id",
        "table_id",
        "description",
        "tags",
        "schema_json.name",
    )
    query_terms = words(lit(query_text))
    matched = table_metadata.select("id", words(document).alias("words")).select(
        "id",
        size("words").alias("length"),
        F.filter("words", lambda term: array_contains(query_terms, term)).alias(
            "matches"
        ),
    )
    matched, corpus_stats = stage_and_measure(
        matched, "matched-words", size=count("*"), mean_length=avg("length")
    )

    term_freqs = (
        matched.select("id", "length", explode("matches").alias("word"))
        .groupBy("id", "length", "word")
        .count()
    )
    doc_freq = count("*")
    idf = term_freqs.groupBy("word").agg(
        log1p((corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
            "rarity"
        )
    )
    relative_length = col("length") / (corpus_stats["mean_length"] or 1.0)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = (
        col("rarity") * col("count") * (BM25_K1 + 1) / (col("count") + length_norm)
    )
    # Round so that equivalent entries tie regardless of floating-point summation order.
    scores = (
        salted_join(term_freqs, idf, "word", "inner")
        .groupBy("id")
        .agg(F.round(F.sum(term_score), 9).alias("score"))
    )

    rank_order = [desc("score"), asc("id")]
    ranked = (
        scores.orderBy(rank_order)
        .limit(top_k)
        .withColumn("rank", row_number().over(Window.orderBy(rank_order)))
    )
    return ranked.join(
        build_prompt_blocks(table_metadata.join(ranked, "id", "left_semi")), "id"
    )
