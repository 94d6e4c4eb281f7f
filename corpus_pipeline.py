"""Build a packing plan for training from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
labels and the benchmark. All but the last return the retained documents with all their columns.
See each operator's docstring for how it handles nulls, empty texts and duplicate rows.

Text is sent to Python in small Arrow batches, since they use memory in addition to the JVM heap. Spark reads
the batch size at execution time, so each stage finishes its Python work before it returns. The toxicity and
repetition filters materialize their output for that reason.
"""

from pyspark.sql import DataFrame, SparkSession

from contactloom.llm.decontamination import drop_contaminated
from contactloom.llm.near_duplicates import drop_near_duplicates
from contactloom.llm.queries import packing_plan
from contactloom.llm.repetition import drop_repetitive
from contactloom.llm.texts import limit_arrow_batch_size
from contactloom.llm.toxicity import drop_toxic, fit_toxicity
from contactloom.plans.staging import stage
from contactloom.sources.tables import Sources


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    tables = Sources(spark, sf_dir)
    with limit_arrow_batch_size(spark):
        return stage(
            drop_toxic(
                docs, fit_toxicity(tables.scan("documents"), tables.scan("labels"))
            ),
            "toxicity",
        )


def remove_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive documents and those with fewer than ten words, including null and empty texts."""
    with limit_arrow_batch_size(spark):
        return stage(drop_repetitive(docs), "quality_rules")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping one row (lowest ID) per cluster."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, Sources(spark, sf_dir).scan("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its training sequence and its offset in that sequence."""
    with limit_arrow_batch_size(spark):
        return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_repetitive),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]
MATERIALIZING_STAGES = {remove_toxic, remove_repetitive}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = Sources(spark, sf_dir).scan("documents")
    for name, stage_fn in STAGES:
        docs = stage_fn(spark, docs, sf_dir)
        if stage_fn not in MATERIALIZING_STAGES:
            docs = stage(docs, name)
    return docs
