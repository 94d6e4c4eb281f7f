from itertools import accumulate

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException

from contactloom.llm.__main__ import main
from contactloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from contactloom.llm.tokens import Vocabulary
from contactloom.sources import files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    checksum,
    make_corpus,
    reference_token_ids,
    random_text,
)
from tests.support import physical_plan, source_rows, values

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(TOKENIZER, end_id=0)


@pytest.mark.parametrize(
    "rows", [[EDGE_CASE_ROWS[-1], *EDGE_CASE_ROWS[:-1]], []], ids=["odd", "empty"]
)
def test_round_trip(spark, tmp_path, vocabulary, rows):
    write_token_files(
        make_corpus(spark, reversed(rows)),
        str(tmp_path),
        vocabulary,
        OrcLayout(shards=3),
    )
    ids = reference_token_ids(TOKENIZER, [text for _, text in rows], 0)
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    assert values(read_token_files(spark, str(tmp_path))) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_corpus(spark, rows), str(tmp_path), vocabulary)


@pytest.mark.parametrize(
    "text", ["'one text'", "concat('text ', id)"], ids=["copies", "distinct"]
)
def test_distributes_skewed_doc_id_across_shards(spark, tmp_path, vocabulary, text):
    documents_df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 7) AS doc_id", f"{text} AS text"
    )
    write_token_files(documents_df, str(tmp_path), vocabulary, OrcLayout(shards=4))
    assert (
        max(
            pyarrow.orc.ORCFile(path).nrows
            for path in (tmp_path / "shards").glob("*.orc")
        )
        < 1600
    )

    starts, doc_ids, ids = zip(
        *values(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    )
    assert list(doc_ids) == values(documents_df, "doc_id")
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))


def test_shard_count_depends_on_input_size_not_session_config(spark, tiny_dir):
    documents_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    layout = OrcLayout(input_bytes_per_shard=100)
    input_bytes = files.size(spark, f"{tiny_dir}/documents.parquet")
    assert layout.shard_count(documents_df) == input_bytes // 100 > 200
    assert (
        layout.shard_count(documents_df.join(documents_df.select("doc_id"), "doc_id"))
        == 2 * input_bytes // 100
    )
    assert (
        layout.shard_count(
            spark.createDataFrame([(1, "of unknown size")], "doc_id long, text string")
        )
        < 200
    )


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path, vocabulary):
    documents_df = make_corpus(
        spark, [(n * 7 % 6000, random_text(n % 50, 40)) for n in range(6000)]
    )
    layout = OrcLayout(shards=2, stripe_bytes=64 * 1024, compression="none")
    write_token_files(documents_df, str(tmp_path), vocabulary, layout)

    paths = sorted((tmp_path / "shards").glob("*.orc"))
    assert [
        n for path in paths for n in pyarrow.orc.read_table(path)["doc_id"].to_pylist()
    ] == list(range(6000))
    orc, (_, first_file) = spark._jvm.org.apache.orc.OrcFile, files.resolve_hadoop_path(
        spark, str(paths[0])
    )
    reader = orc.createReader(
        first_file, orc.readerOptions(spark._jsc.hadoopConfiguration())
    )
    assert reader.getStripes().size() > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    id_streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList().toArray()
        if stream.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= id_streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    filtered_df = read_token_files(spark, str(tmp_path)).filter("doc_id = 1234")
    assert (
        "EqualTo(doc_id,1234)" in physical_plan(filtered_df)
        and filtered_df.count() == 1
    )


def test_query_matches_reference_tokenizer(spark, tiny_dir, tmp_path):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in source_rows(tiny_dir, "documents")
    )
    ids = reference_token_ids(TOKENIZER, [text for _, text in rows], 0)
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        [doc_id for doc_id, _ in rows], starts, map(len, ids), map(checksum, ids)
    )
    main(["token_file_index", "--input", tiny_dir, "--output", str(tmp_path)])
    assert values(spark.read.parquet(f"{tmp_path}/token_file_index")) == list(expected)
    assert read_token_files(spark, f"{tmp_path}/token_files").count() == len(rows)
