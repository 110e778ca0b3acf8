"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in the shared folder,
so losing an executor recomputes at most one stage. All stages but the last return the ``documents`` schema.
Extra input columns are ignored regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.domains import with_posteriors
from tidemark.llm.jobs import DOMAIN_TARGETS, train_classifier_from_labels, read_table
from tidemark.llm.language import identify_languages, train_language_filters
from tidemark.llm.mixing import fit_sampling_rates, repeat_rows, with_copy_counts
from tidemark.llm.packing import pack_documents
from tidemark.llm.pii import mask_pii
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import create_scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least 50% n-gram coverage in one of the languages learned from ``lang``.

    Null texts and texts without letters are dropped. If no row has a language label, all rows are dropped.
    A row's own ``lang`` is not used when scoring it, and retained rows are unchanged.
    """
    identified = identify_languages(docs, train_language_filters(docs))
    return identified.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document per group. Null and blank texts form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def scrub_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked = mask_pii(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weights, using a classifier trained on ``labels`` in ``sf_dir``.

    Documents are never upsampled, as that would undo the deduplication. If none are labelled, all are kept.
    """
    classifier = train_classifier_from_labels(docs, read_table(spark, sf_dir, "labels"))
    classified = with_posteriors(docs.select(*DOCUMENT_COLUMNS), classifier)
    rates = fit_sampling_rates(
        classified, classifier.domains, DOMAIN_TARGETS, max_rate=1.0
    )
    return repeat_rows(with_copy_counts(classified, rates)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a 2,048-token sequence. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("personal_data", scrub_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan for the retained rows."""
    scratch_dir = create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
