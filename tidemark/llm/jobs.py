"""Jobs that run each operator with standard settings on a full table from a directory of ``<table>.parquet`` inputs.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import pii, secret_scan
from tidemark.llm.domains import (
    DomainClassifier,
    train_domain_classifier,
    with_posteriors,
)
from tidemark.llm.embedding_dedup import find_similar_vectors
from tidemark.llm.hamming_search import find_nearest_codes
from tidemark.llm.language import identify_languages, train_language_filters
from tidemark.llm.main_text import extract_main_text, train_block_classifier
from tidemark.llm.mixing import fit_sampling_rates, with_copy_counts
from tidemark.llm.packing import pack_documents
from tidemark.llm.sample_pages import generate_sample_pages
from tidemark.llm.simhash import find_near_duplicates
from tidemark.llm.spans import format_spans, filter_by_kind
from tidemark.llm.token_shards import read_token_shards, write_token_shards
from tidemark.llm.vectors import binary_quantize
from tidemark.session import materialize, create_scratch_folder

# Target fraction of training tokens for each domain.
DOMAIN_TARGETS = {"prose": 0.90, "low_quality": 0.08, "toxic": 0.02}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def train_classifier_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5_000
) -> DomainClassifier:
    """Train a classifier for the ``DOMAIN_TARGETS`` domains on the documents of at most ``max_examples`` label rows."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when((F.col("toxic") == 0) & (F.col("quality") == 0), "low_quality")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), "prose")
    )
    domain_labels = labels.select("doc_id", domain.alias("domain")).dropna()
    sample = domain_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return train_domain_classifier(examples, max_examples=max_examples)


def domain_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a sampling rate and copy count so the corpus matches the target domain weights."""
    docs = read_table(spark, input_dir, "documents")
    classifier = train_classifier_from_labels(
        docs, read_table(spark, input_dir, "labels")
    )
    classified = materialize(
        with_posteriors(docs, classifier).select(
            "doc_id", "source", "n_words", "posteriors"
        )
    )
    mixed = with_copy_counts(
        classified, fit_sampling_rates(classified, classifier.domains, DOMAIN_TARGETS)
    )
    posterior_by_domain = {
        domain: F.col("posteriors")[index]
        for index, domain in enumerate(classifier.domains)
    }
    posteriors = [
        posterior_by_domain.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_TARGETS
    ]
    return mixed.select("doc_id", "source", "n_words", *posteriors, "rate", "copies")


def token_matrices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed token ID matrices, then read the files back and return all sequences."""
    shard_dir = output_dir or create_scratch_folder(spark)
    write_token_shards(read_table(spark, input_dir, "documents"), shard_dir)
    return read_token_shards(spark, shard_dir)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training for evaluation."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all document chunks into as few 2,048-token sequences as possible."""
    return pack_documents(read_table(spark, input_dir, "documents"))


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's vectors into connected components (cosine similarity >= 0.93), keeping the first of each."""
    return find_similar_vectors(
        read_table(spark, input_dir, "embeddings"), min_cosine=0.93
    )


def text_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents into connected components by SimHash (four-word shingles, Hamming distance <= 4)."""
    return find_near_duplicates(
        read_table(spark, input_dir, "documents"), shingle_words=4, max_distance=4
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page using a classifier trained on the library's sample pages."""
    extracted = extract_main_text(
        read_table(spark, input_dir, "pages"),
        train_block_classifier(generate_sample_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th vector, find the 10 nearest among all vectors by Hamming distance on binary-quantized codes."""
    codes = read_table(spark, input_dir, "embeddings").select(
        "vec_id", binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("vec_id") % 50 == 0), codes, k=10)


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect credentials and high-entropy tokens in each document."""
    findings = secret_scan.find_secrets(read_table(spark, input_dir, "documents"))
    return findings.select(
        "doc_id",
        *_span_summary_columns(
            [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
        ),
    )


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect PII in each document: addresses, card and account numbers, and phone numbers."""
    findings = pii.find_pii(read_table(spark, input_dir, "documents"))
    return findings.select(
        "doc_id",
        *_span_summary_columns(
            [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
        ),
    )


def _span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Return counts and a digest of the rule-based span kinds, for comparing runs, followed by all formatted spans."""
    return [
        *(
            F.size(filter_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind("spans", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    ]
