"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import zlib
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from contactloom.llm.decontamination import find_contamination
from contactloom.llm.language_id import fit_language_filters, identify_language
from contactloom.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from contactloom.llm.packing import split_into_chunks, pack_chunks
from contactloom.llm.quality_classifier import fit_quality, score_quality
from contactloom.llm.repetition import measure_repetition
from contactloom.llm.suffix_tree import fit_suffix_tree, score_texts
from contactloom.llm.token_files import read_token_files, write_token_files
from contactloom.llm.tokens import ID_TYPE, Vocabulary
from contactloom.llm.toxicity import fit_toxicity, score_toxicity
from contactloom.llm.training import in_fold
from contactloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
)
from contactloom.session import scratch_folder
from contactloom.sources.tables import Sources

LABEL_FOLDS = 5
SEQUENCE_TOKENS = 4096
SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# DuckDB queries by name, for the full or partial results that can be expressed in SQL.
SQL = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (resources.files(__package__) / "sql").iterdir()
}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the labels is held out for evaluation."""
    tables = Sources(spark, data_dir)
    model = fit_toxicity(
        tables.scan("documents"), tables.scan("labels").filter(~in_fold(LABEL_FOLDS))
    )
    return _with_prediction(
        score_toxicity(tables.scan("documents"), model), threshold=0.5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk in sequences of 4,096 tokens."""
    return packing_plan(Sources(spark, data_dir).scan("documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a CRC32 checksum."""
    chunks = split_into_chunks(
        documents, Vocabulary.from_file("word_bpe_49k.json", end_id=1), SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    documents = Sources(spark, data_dir).scan("documents")
    held_out = in_fold(10)
    tree = fit_suffix_tree(documents.filter(~held_out))
    count_cols = [
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
    ]
    scored = score_texts(documents, tree)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    tables = Sources(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        tables.scan("documents"), tables.scan("benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-gram and line repetition metrics, and whether it passes the repetition filters."""
    return measure_repetition(Sources(spark, data_dir).scan("documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs matched by ``SITE_RULES`` provide the labels for rule mining."""
    pages = Sources(spark, data_dir).scan("pages")
    return classify_urls(
        pages, SITE_RULES, mine_rules(apply_site_rules(pages, SITE_RULES))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with Bloom filters trained on two thirds of the documents."""
    documents = Sources(spark, data_dir).scan("documents")
    held_out = in_fold(3, fold=1)
    predictions = identify_language(
        documents, fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on four-word shingles."""
    documents = Sources(spark, data_dir).scan("documents")
    return find_near_duplicates(
        documents, SimilaritySettings(shingle_words=4, min_percent=80)
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels is held out."""
    tables = Sources(spark, data_dir)
    model = fit_quality(
        tables.scan("documents"), tables.scan("labels").filter(~in_fold(LABEL_FOLDS))
    )
    return _with_prediction(
        score_quality(tables.scan("documents"), model), threshold=0.3
    )


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    folder = folder or scratch_folder(spark, "token-files")
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
    write_token_files(Sources(spark, data_dir).scan("documents"), folder, vocabulary)
    stored = read_token_files(spark, folder)
    return stored.mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted,
        *scored.columns[2:]
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, bounds = batch["ids"].values.to_numpy().view(ID_TYPE), batch[
            "ids"
        ].offsets.to_numpy().astype(np.int64)
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
            pa.int64(),
        )
        index_cols = {name: batch[name] for name in ("doc_id", "start")}
        yield pa.record_batch(
            {**index_cols, "n_tokens": np.diff(bounds), "ids_crc32": checksums}
        )
