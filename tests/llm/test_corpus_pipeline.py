"""Tests that each pipeline stage's output feeds the next stage. All documents and addresses are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import make_arrow_table, make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    checksum,
    make_document,
    generate_text,
    encode_document,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

CLEAN_DOCS = [
    make_document(n, generate_text(n, 120, language), language)
    for n, language in enumerate(["aa", "bb"] * 60)
]
TOXIC_DOCS = [
    make_document(n, f"{generate_text(n, 120)} Nitwit, dolt!") for n in range(200, 240)
]
UNKNOWN_LANGUAGE_DOCS = [
    make_document(300, None),
    make_document(301, ""),
    make_document(302, "12 34"),
    make_document(303, "ξένη γλώσσα", None),
]
DUPLICATE_DOCS = [
    make_document(400, CLEAN_DOCS[0][1]),
    make_document(401, CLEAN_DOCS[2][1].upper()),
    CLEAN_DOCS[4],
]
EDGE_CASE_DOCS = [
    make_document(500, f"{generate_text(500)} ann@post.example", None, None),
    make_document(501, generate_text(501, 60_000)),
]
EDGE_CASE_DOCS += [make_document(None, generate_text(502))]
LABELS = (
    [(n, 1, 0) for n in range(0, 120, 3)]
    + [(n, 1, 1) for n in range(200, 230)]
    + [(1, None, None)]
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(
            CLEAN_DOCS
            + TOXIC_DOCS
            + UNKNOWN_LANGUAGE_DOCS
            + DUPLICATE_DOCS
            + EDGE_CASE_DOCS,
            DOCUMENT_SCHEMA,
        ),
        data_dir / "documents.parquet",
    )
    pq.write_table(make_arrow_table(LABELS, LABEL_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tables) -> dict[str, list]:
    """Return each stage's output rows, given extra input columns whose names collide with those the operators add."""
    colliding_columns = dict.fromkeys(
        ["score", "lang_pred", "component_id", "spans", "rate", "copies", "piece"],
        F.lit("extra"),
    )
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + EDGE_CASE_DOCS
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, make_df(rows, DOCUMENT_SCHEMA).withColumns(colliding_columns), tables
        )
        assert (
            name == "packing" or result_df.dtypes == make_df([], DOCUMENT_SCHEMA).dtypes
        )
        rows = stage_outputs[name] = result_df.collect()
    return stage_outputs


def to_sorted_row_strings(rows: list) -> list[str]:
    return sorted(str(tuple(row)) for row in rows)


def test_language_filter_drops_only_unknown_languages(results):
    assert to_sorted_row_strings(results["language_id"]) == to_sorted_row_strings(
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS
    )


def test_dedup_drops_only_duplicates(results):
    assert to_sorted_row_strings(results["near_dedup"]) == to_sorted_row_strings(
        CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
    )


def test_masking_changes_only_pii(results):
    masked = make_document(500, f"{generate_text(500)} [EMAIL]", None, None)
    assert to_sorted_row_strings(results["personal_data"]) == to_sorted_row_strings(
        [*CLEAN_DOCS, *TOXIC_DOCS, masked, *EDGE_CASE_DOCS[1:]]
    )


def test_mixing_downsamples_toxic_domain_without_duplicating_rows(results):
    sampled = to_sorted_row_strings(results["mixing"])
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(
        to_sorted_row_strings(results["personal_data"])
    )
    assert (
        len(set(sampled) & set(to_sorted_row_strings(CLEAN_DOCS))) >= 118
        and len(set(sampled) & set(to_sorted_row_strings(TOXIC_DOCS))) < 25
    )


def test_packing_includes_all_retained_documents(results):
    first_piece_checksums = {
        row.doc_id: row.ids_crc32 for row in results["packing"] if row.piece == 0
    }
    assert first_piece_checksums == {
        row.doc_id: checksum(encode_document(row.text)[:2048])
        for row in results["mixing"]
    }


def test_run_applies_stages_in_order(spark, tables, results):
    assert to_sorted_row_strings(
        corpus_pipeline.run(spark, tables).collect()
    ) == to_sorted_row_strings(results["packing"])


@pytest.mark.parametrize(
    ("name", "kept"),
    [("near_dedup", 1), ("personal_data", 4), ("mixing", 4), ("packing", 4)],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tables, name, kept):
    rows = [
        make_document(900, None),
        make_document(900, None),
        make_document(901, "", None, None),
        make_document(None, None, None, None),
    ]
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_df(rows, DOCUMENT_SCHEMA), tables
        ).count()
        == kept
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table([], LABEL_SCHEMA), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
