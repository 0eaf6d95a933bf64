"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` and ``conversations``
as ``<name>.parquet``.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import complex_literal
from slotcast.llm.bpe import compile_lexicon
from slotcast.llm.chat_digests import digest_conversations
from slotcast.llm.chat_template import ChatTokenizer
from slotcast.llm.chat_trees import format_conversations
from slotcast.llm.clustering import KMeansConfig, cluster_vectors
from slotcast.llm.corpus import read_corpus
from slotcast.llm.html_text import extract_main_text
from slotcast.llm.jaccard_join import similarity_classes
from slotcast.llm.language_model import train_language_model
from slotcast.llm.lexical_search import build_lexical_index, rank_documents
from slotcast.llm.mixing import MixtureConfig, compute_mixing_rates
from slotcast.llm.passages import remove_repeated_passages
from slotcast.llm.quality import BASE_THRESHOLDS, evaluate_documents
from slotcast.llm.secret_scan import BASE_RULES, find_secrets
from slotcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    url_contains_term,
)
from slotcast.llm.vector_search import build_index, search
from slotcast.sources.workspace import drop_scratch_tables

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Terms that flag a URL as gambling, adult content, drug sales or advertising.
UNWANTED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Sample two thirds of the corpus by word count, from clean text only. Upweight lower-resource languages
# without repeating any document.
TRAINING_MIXTURE = MixtureConfig(
    {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}, size=2 / 3, max_rate=1.0
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, labelling URLs with an unwanted term as bad and all others as good."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"),
        URL_RULES,
        url_contains_term(F.col("url"), UNWANTED_TERMS),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.8 on five-word shingles) and count their matches."""
    return similarity_classes(read_corpus(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on an 80% split of the documents and use it to score all of them."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train_language_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vectors = _quantize_vectors(read_corpus(spark, data_dir, "embeddings"), 256)
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it is kept, and which thresholds it fails."""
    evaluated = evaluate_documents(read_corpus(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.signal for rule in BASE_THRESHOLDS])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    docs = read_corpus(spark, data_dir, "documents")
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return compile_lexicon(docs).round_trip(docs).select("doc_id", "n_tokens", *digests)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled document a domain: ``toxic``, ``low_quality``, or its language if the text is clean."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .otherwise(F.col("lang"))
    )
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return labelled.select("doc_id", domain.alias("domain"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-document sampling rates needed to match ``TRAINING_MIXTURE``."""
    docs = read_corpus(spark, data_dir, "documents")
    rates = compute_mixing_rates(
        docs,
        labelled_domains(docs, read_corpus(spark, data_dir, "labels")),
        TRAINING_MIXTURE,
    )
    posteriors = (
        F.col("posteriors")[name].alias(f"posterior_{name}")
        for name in TRAINING_MIXTURE.weights
    )
    return rates.select("doc_id", "n_tokens", "rate", "copies", *posteriors)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the base rules' findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        entries = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "n_blocks",
        "n_repeated_blocks",
        "n_kept_blocks",
    )


def chat_training_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations and merge those with a common prefix into trees of up to 16,384 tokens."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), ChatTokenizer.load()
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as trees and decode them, returning digests to verify that the round trip is lossless."""
    tokenizer = ChatTokenizer.load()
    return digest_conversations(
        format_conversations(conversations, tokenizer), tokenizer
    )


CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           '\\|</?s>|\[/?(?:SYS|INST|TEXT)\]|\[ROLE\]' AS escaped
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS all_text,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss_text,
           sum(length(text) + len(regexp_extract_all(text, escaped)) + CASE role
               WHEN 'system' THEN length('[SYS][/SYS]')
               WHEN 'user' THEN length('[INST][/INST]')
               WHEN 'assistant' THEN length('<s></s>')
               ELSE length('[ROLE][TEXT][/TEXT]' || role) + len(regexp_extract_all(role, escaped)) END) AS characters
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_text) AS turns_sha256, length(loss_text) AS loss_chars,
       sha256(loss_text) AS loss_sha256, characters::BIGINT AS formatted_chars
FROM joined
"""


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k = 8, 10 iterations) on the 64-dimensional vectors, quantized to steps of 1/1024.

    Each row also includes the cluster and total inertia (sum of squared distances, null on 64-bit
    overflow) and a digest of its centroid.
    """
    vectors = _quantize_vectors(read_corpus(spark, data_dir, "embeddings"), 1024)
    clustering = cluster_vectors(
        vectors, KMeansConfig(dimensions=64, clusters=8, rounds=10, seed=3)
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    inertias = clustering.members.groupBy("cluster").agg(
        F.expr("sum(CAST(distance AS decimal(28, 0))) AS own")
    )
    cluster_stats = inertias.select(
        "cluster",
        F.expr("try_cast(own AS long) AS cluster_inertia"),
        F.expr("try_cast(sum(own) OVER () AS long) AS inertia"),
        complex_literal(digests, "array<string>")[inertias.cluster].alias(
            "centroid_sha256"
        ),
    )
    enriched = clustering.members.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select(*clustering.members.columns, *cluster_stats.columns[1:])


VECTOR_CLUSTERS_SQL = """
WITH RECURSIVE cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster
    FROM cells WHERE place = 1 QUALIFY cluster < 8
), centroids AS (
    SELECT 0 AS step, cluster, place, x AS centre FROM seeds JOIN cells USING (vec_id)
    UNION ALL
    SELECT step + 1, cluster, place, coalesce(mean, centre)
    FROM centroids LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN (
            SELECT vec_id, cluster FROM cells JOIN centroids USING (place) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster) = 1
        ) USING (vec_id) GROUP BY cluster, place
    ) USING (cluster, place)
    WHERE step < 10
), members AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance,
           sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM cells JOIN centroids USING (place) WHERE step = 10 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents for each benchmark item by BM25 score (k1 = 2, b = 0.5)."""
    index = build_lexical_index(read_corpus(spark, data_dir, "documents"))
    items = read_corpus(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    ranked = rank_documents(index, items, k=50)
    drop_scratch_tables(index)
    return ranked.withColumnRenamed("query_id", "item_id")


BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS own_terms, sum(count(*)) OVER () AS all_terms,
           count(DISTINCT id) OVER () AS documents, 50 + 50 * own_terms * documents // all_terms AS m
    FROM terms WHERE NOT is_item GROUP BY id, term
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""
    component_expr = (
        f"IF(abs(double(x)) < double('infinity'), floor({scale} * double(x)), NULL)"
    )
    return vectors.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_expr}) AS embedding"
    )
