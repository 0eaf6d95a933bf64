"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns.
Null texts fail the quality rules, and deduplication removes rows with a null or repeated id.
Extra columns pass through regardless of their names, except that redaction overwrites ``n_chars``.
Empty input produces empty output. Texts are never split, so task memory grows with the longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.bpe import compile_lexicon
from slotcast.llm.corpus import read_corpus, materialize_and_free_shuffle
from slotcast.llm.jaccard_join import drop_near_duplicates
from slotcast.llm.mixing import mix_documents
from slotcast.llm.quality import filter_by_quality
from slotcast.llm.queries import TRAINING_MIXTURE, labelled_domains
from slotcast.llm.secret_scan import redact_secrets


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality threshold."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the training mixture, deriving domains from ``lang`` and the ``labels`` table."""
    return mix_documents(
        docs,
        labelled_domains(docs, read_corpus(spark, sf_dir, "labels")),
        TRAINING_MIXTURE,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the packed ``token_ids`` for each document."""
    return compile_lexicon(docs).encode(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("secret_redaction", redact),
    ("domain_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
