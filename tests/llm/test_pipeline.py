"""Tests for each stage of the corpus pipeline."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from holdshort.llm.jaccard_join import near_duplicate_groups
from holdshort.sources.tables import read_table, write_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    """Run the pipeline once and return each stage's input DataFrame and the final result."""
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda _, docs, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs), data_dir
        )

    stages = [capture_input(*stage) for stage in corpus_pipeline.STAGES]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, medium_dir)
    return stage_inputs | {"result": result}


def test_all_stages_receive_same_schema(tables):
    *stage_inputs, _ = tables.values()
    assert len(stage_inputs) == 5 and all(
        docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs
    )


def test_filters_drop_toxic_and_low_quality_documents_and_keep_clean_ones(
    spark, medium_dir, tables
):
    labels = read_table(spark, medium_dir, "labels").toPandas()
    passed_toxicity, passed_both = (
        labels.doc_id.isin(tables[stage].toPandas().doc_id)
        for stage in ("quality_classifier", "near_duplicates")
    )
    assert (
        passed_toxicity[labels.toxic == 1].mean() < 0.15
        and not passed_both[labels.quality == 0].any()
    )
    assert passed_both[(labels.toxic == 0) & (labels.quality == 1)].mean() > 0.98


def test_deduplication_keeps_lowest_doc_id_per_group(tables):
    component_ids = (
        near_duplicate_groups(tables["near_duplicates"])
        .select("component_id")
        .distinct()
    )
    assert_rows_equal(
        tables["source_mixing"].select("doc_id"), collect_rows(component_ids)
    )
    assert tables["source_mixing"].count() < tables["near_duplicates"].count()


def test_packs_every_document_copy_from_source_mixing(tables, plain_ids):
    deduplicated, mixed = (
        tables[stage].toPandas() for stage in ("source_mixing", "packing")
    )
    word_counts = [
        docs.text.str.split().str.len().sum() for docs in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    expected = (
        mixed.text.map(lambda text: len(plain_ids(text)) + 1)
        .groupby(mixed.doc_id)
        .sum()
    )
    assert_rows_equal(
        tables["result"].groupBy("doc_id").sum("length"), expected.items()
    )


def test_packed_token_ids_match_reference_tokenizer(tables, plain_ids):
    ids_by_doc = {
        doc.doc_id: [*plain_ids(doc.text), 1]
        for doc in tables["source_mixing"].collect()
    }
    for chunk in tables["result"].collect():
        expected = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert np.array_equal(np.frombuffer(chunk.ids, "<u2"), expected)
        assert chunk.ids_crc32 == zlib.crc32(expected)


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]]
)
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    docs = write_table(
        with_conflicting_columns(make_documents(spark, rows)), tmp_path, "documents"
    )
    write_table(
        docs.selectExpr("doc_id", "1 AS quality", "int(NULL) AS toxic"),
        tmp_path,
        "labels",
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == {doc_id for doc_id, _ in rows}
