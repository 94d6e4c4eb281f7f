"""CLI for the corpus queries: ``python -m contactloom.llm QUERY --input DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from contactloom.llm import queries
from contactloom.plans.staging import temporary_staging
from contactloom.session import create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.repetition_quality,
        queries.quality_scores,
        queries.language_predictions,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.packed_sequences,
        queries.token_file_index,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="contactloom.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="folder of Parquet tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder that gets the result, in a new folder named QUERY",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or create_session()
    query = QUERIES[args.query]
    # Token files are the main output of token_file_index, so write them alongside its result.
    query_kwargs = (
        {"folder": f"{args.output}/token_files"}
        if query is queries.token_file_index
        else {}
    )
    with temporary_staging(spark):
        query(spark, args.input, **query_kwargs).write.parquet(
            f"{args.output}/{args.query}"
        )


if __name__ == "__main__":
    main()
