import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from slotcast.llm.corpus import read_corpus
from slotcast.sources.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    by_id,
    sample_rows,
    write_corpus,
    write_edge_case_documents,
)
from tests.llm.test_bpe import library_ids
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_secret_scan import reference_secret_scan


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    english_texts = (
        row["text"]
        for row in sample_rows("documents", "sf0.01")[200:]
        if row["lang"] == "en"
    )
    long_text = "\n".join(
        text
        for text in english_texts
        if len(text) > 1_000 and not reference_quality_counts(text)["n_repeat_words"]
    )
    texts = write_edge_case_documents(tmp_path, long_text)
    write_corpus(
        tmp_path,
        "labels",
        [{"doc_id": 10_001}, {"quality": 1}, *sample_rows("labels")[:5]],
    )
    docs = read_corpus(spark, str(tmp_path), "documents")
    docs = docs.union(docs.where("doc_id < 9")).union(
        docs.where("doc_id < 3").withColumn("doc_id", F.lit(None))
    )
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "toxic", "domain", "n_tokens"]
        }
    )
    input_columns, stage_outputs = docs.columns, []
    for _, stage in STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs)

    filtered = {
        row.doc_id: row.text
        for row in stage_outputs[0].where("doc_id IS NOT NULL").collect()
    }
    deduplicated, redacted, mixed, encoded = map(by_id, stage_outputs[1:])
    assert (
        0.7 * len(texts) < len(filtered) < len(texts)
        and len(long_text.split()) > 50_000
    )
    assert not any(
        reference_quality_counts(text)["base_failed"] for text in filtered.values()
    )
    assert (
        deduplicated.keys()
        == {cluster_id for _, cluster_id, _ in brute_force_clusters(filtered)}
        < filtered.keys()
    )
    ids_with_secrets = {
        doc_id
        for doc_id, row in deduplicated.items()
        if reference_secret_scan(row["text"])
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id, row in deduplicated.items() if redacted[doc_id] != row
    }
    assert all(
        not reference_secret_scan(row["text"]) and row["n_chars"] == len(row["text"])
        for row in redacted.values()
    )
    assert 0.4 * len(redacted) < len(mixed) < len(redacted) and all(
        row == redacted[doc_id] for doc_id, row in mixed.items()
    )
    assert encoded.keys() == mixed.keys()
    for doc_id, row in encoded.items():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library_ids(
            mixed[doc_id]["text"]
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for table_name in ("documents", "labels"):
        write_corpus(tmp_path, table_name, [])
        pq.write_table(
            pq.read_table(tmp_path / f"{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    result_df = run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and result_df.count() == 0
    )
