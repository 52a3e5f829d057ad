"""Corpus pipeline tests. The corpus, including its toxic and low-quality text, is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from gaugehouse.sources.tables import create_inline_table
from gaugehouse.workspace import stage
from tests.llm.corpora import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows

CLEAN_DOCS = {doc_id: prose(doc_id, 70) for doc_id in range(100)} | {
    100: prose("long", 20_000)
}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 35)} you idiot, scum {prose(-doc_id, 35)}"
    for doc_id in range(200, 230)
}
LOW_QUALITY_DOCS = {
    300: None,
    301: "",
    302: "buy now " * 60,
    303: CLEAN_DOCS[1].replace(" ", " | "),
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[2],
    401: CLEAN_DOCS[3] + " Footer.",
    402: CLEAN_DOCS[3].lower(),
}


def save_corpus(spark, corpus_dir, texts_by_id):
    sources = ["books", "web", "web", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 4])
        for doc_id, text in texts_by_id.items()
    ]
    docs = with_conflicting_columns(
        create_inline_table(spark, rows + rows[:1], DOCUMENTS_SCHEMA),
        "score kept size shard row",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts_by_id if doc_id % 5
    ]
    create_inline_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_outputs = {
        "input": (
            docs := save_corpus(
                spark,
                corpus_dir,
                CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS,
            )
        )
    }
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = stage(transform(spark, docs, corpus_dir), name)
    return stage_outputs


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_removes_only_expected_documents(outputs):
    assert collect_doc_ids(outputs["toxicity"]) == [
        0,
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
    ]
    assert collect_doc_ids(outputs["quality_rules"]) == [
        0,
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
    ]
    assert collect_doc_ids(outputs["near_duplicates"]) == list(CLEAN_DOCS)


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes for docs in list(outputs.values())[:-1]
    )


def test_packing_includes_every_copy_from_mixing(outputs):
    copies = Counter(collect_doc_ids(outputs["mixing"]))
    assert max(copies.values()) == 3 and set(copies) < set(CLEAN_DOCS)
    assert Counter(collect_doc_ids(outputs["packing"].filter("start = 0"))) == copies


def test_cli_writes_fixed_length_sequences_to_shards(spark, tmp_path, monkeypatch):
    args = [
        "--input",
        data_folder("sf0.001"),
        "--output",
        str(tmp_path / "shards"),
        "--shards",
        "2",
    ]
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", *args])
    corpus_pipeline.main()
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        output_df.selectExpr("shard", "length(ids)").distinct()
    ) == [(0, 4_096), (1, 4_096)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    save_corpus(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
