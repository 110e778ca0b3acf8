"""Tests for the built-in corpus jobs on sample and empty tables."""

import html
import re
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table
from tests.llm import test_pii, test_secret_scan
from tests.llm.corpus import encode_document
from tests.llm.test_embedding_dedup import VECTOR_SCHEMA, make_clustered_vectors
from tests.llm.test_packing import assert_gapless
from tests.llm.test_simhash import reference_fingerprint
from tests.results import assert_job_matches_its_sql, read_input_as_pandas
from tidemark.llm import jobs

EXPECTED_COLUMNS = {
    jobs.domain_mixture: "doc_id source n_words p_prose p_low_quality p_toxic rate copies",
    jobs.token_matrices: "shard row n_tokens ids_crc32 doc_ids pieces cu_seqlens id_bytes input_ids position_ids",
    jobs.document_languages: "doc_id held_out lang_pred score",
    jobs.sequence_plan: "doc_id piece start length ids_crc32 sequence_id offset partition partition_sequences"
    " partition_lower_bound",
    jobs.embedding_duplicates: "vec_id n_links component_id kept",
    jobs.text_duplicates: "doc_id fingerprint component_id",
    jobs.page_texts: "page_id url text n_chars",
    jobs.nearest_embeddings: "query_id rank neighbor_id distance",
    jobs.document_secrets: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.document_personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
}


@pytest.fixture
def beside_documents(spark, small_tables):
    documents = read_input_as_pandas(small_tables, "documents")
    return (
        lambda job: job(spark, small_tables)
        .toPandas()
        .merge(documents, on="doc_id", how="outer")
    )


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_columns(
    spark, small_tables, tmp_path, job
):
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(small_tables) / name).empty_table(), tmp_path / name
        )
    result_df = job(spark, str(tmp_path))
    assert (
        result_df.columns == EXPECTED_COLUMNS[job].split() and result_df.collect() == []
    )


@pytest.mark.parametrize("job", [jobs.embedding_duplicates, jobs.nearest_embeddings])
def test_vector_jobs_match_reference_sql(spark, small_tables, tmp_path, job):
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate(make_clustered_vectors(200, 16).tolist())
    ]
    rows += [
        (200, None, 1),
        (250, [0.0] * 16, 1),
        (300, [None] * 16, 1),
        (350, rows[0][1], None),
        (400, [1.0], 1),
    ]
    pq.write_table(
        make_arrow_table(rows, VECTOR_SCHEMA), tmp_path / "embeddings.parquet"
    )
    for sf_dir in (small_tables, str(tmp_path)):
        assert_job_matches_its_sql(spark, job, sf_dir)


def test_domain_mixture_matches_target_weights(spark, medium_tables):
    mixture = jobs.domain_mixture(spark, medium_tables).toPandas()
    tokens = mixture.rate * mixture.n_words
    weights = {
        domain: (tokens * mixture[f"p_{domain}"]).sum() / tokens.sum()
        for domain in jobs.DOMAIN_TARGETS
    }
    assert weights == pytest.approx(jobs.DOMAIN_TARGETS, abs=0.002)
    assert len(mixture) == len(read_input_as_pandas(medium_tables, "documents"))


def test_language_predictions_are_accurate_on_held_out_split(beside_documents):
    result = beside_documents(jobs.document_languages)
    assert result.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.97


def test_packing_jobs_fit_all_tokens_in_near_minimal_sequence_count(
    spark, small_tables, beside_documents
):
    total_tokens = sum(
        len(encode_document(text))
        for text in read_input_as_pandas(small_tables, "documents").text
    )
    plan = beside_documents(jobs.sequence_plan)
    matrices = jobs.token_matrices(spark, small_tables).toPandas()
    assert_gapless(plan, 2048)
    assert plan.length.sum() == matrices.n_tokens.sum() == total_tokens
    assert plan.sequence_id.nunique() == len(matrices) <= total_tokens / 2048 + 2


def test_fingerprints_match_full_text_reference(beside_documents):
    result = beside_documents(jobs.text_duplicates)
    assert result.fingerprint.tolist() == [
        f"{reference_fingerprint(text):016x}" for text in result.text
    ]
    assert (result.groupby("text").component_id.nunique() == 1).all()


def test_page_texts_extracts_article_content(spark, medium_tables):
    pages = (
        jobs.page_texts(spark, medium_tables)
        .toPandas()
        .merge(read_input_as_pandas(medium_tables, "pages"), how="outer")
    )
    for page in pages.itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


@pytest.mark.parametrize(
    ("job", "plain_spans"),
    [
        (jobs.document_personal_data, test_pii.plain_spans),
        (
            jobs.document_secrets,
            lambda text: sorted(
                test_secret_scan.plain_spans(text), key=lambda span: span[1]
            ),
        ),
    ],
)
def test_span_report_hashes_and_counts_match_reference_for_base_types(
    beside_documents, job, plain_spans
):
    result = beside_documents(job)
    for _, row in result.iterrows():
        expected = [":".join(map(str, span)) for span in plain_spans(row.text)]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row.spans.split(","))
        for count_column in EXPECTED_COLUMNS[job].split()[1:-2]:
            assert row[count_column] == sum(
                span.startswith(count_column.removeprefix("n_")) for span in expected
            )
    assert result.spans.str.len().sum() > 0
