import corpus_pipeline
from contactloom.llm import texts
from contactloom.plans.staging import stage
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.llm.test_toxicity import toxic_text
from tests.support import make_dataframe, values


def write_tables(
    spark,
    data_dir,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    make_corpus(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    labelled_docs = [
        (n, toxic_text(n) if n % 5 == 0 else random_text(n, 50))
        for n in range(100, 300)
    ]
    item = random_text(20, 12)
    bad_docs = [
        (30, random_text(30, 8) * 9),
        (400, random_text(101, 50) + " more"),
        (40, f"{random_text(40, 60)} {item}"),
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in labelled_docs]
    data_dir = write_tables(
        spark, tmp_path, labelled_docs + bad_docs + EDGE_CASE_ROWS, labels, [(0, item)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        filtered_docs = stage(stage_fn(spark, docs, data_dir), name)
        assert filtered_docs.dtypes == docs.dtypes
        removed_ids[name], docs = (
            values(docs.exceptAll(filtered_docs), "doc_id"),
            filtered_docs,
        )
    assert removed_ids == {
        "toxicity": list(range(100, 300, 5)),
        "quality_rules": [1, 2, 3, 4, 7, 30],
        "near_duplicates": [8, 400],
        "decontamination": [40],
    }
    assert values(
        corpus_pipeline.pack(spark, docs, data_dir).filter("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


def test_arrow_batch_limit_applies_when_caller_materializes_stages(
    spark, tmp_path, monkeypatch
):
    original_slices = texts.slices
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def slices_with_size_check(strings, *args):
        if strings.nbytes > 20_000:
            raise MemoryError(f"A batch has {strings.nbytes} bytes of text.")
        return original_slices(strings, *args)

    monkeypatch.setattr(texts, "BATCH_BYTES", 10_000)
    monkeypatch.setattr(texts, "slices", slices_with_size_check)
    documents = [
        (n, random_text(n, 500))
        for n in range(20 * spark.sparkContext.defaultParallelism)
    ]
    data_dir = write_tables(
        spark, tmp_path, documents, [(n, 0) for n, _ in documents], []
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    original_value = spark.conf.get(config_key)
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, data_dir), name)
    assert values(docs.filter("piece = 0"), "doc_id") == [n for n, _ in documents]
    assert spark.conf.get(config_key) == original_value


def test_empty_tables_produce_empty_plan(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
