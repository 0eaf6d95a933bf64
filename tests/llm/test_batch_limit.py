import pyarrow as pa
import pytest

from slotcast.llm.corpus import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    limit_arrow_batch_size,
)
from slotcast.llm.queries import main_texts, nearest_vectors, secret_spans
from tests.support import get_sample_data_dir, values


def test_arrow_batch_size_is_bounded(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts_df = (
        spark.newSession()
        .range(0, 2_000, 1, 1)
        .selectExpr("repeat('word ', 2000) AS text")
    )
    batch_sizes = (
        limit_arrow_batch_size(texts_df)
        .mapInArrow(measure_batches, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_sizes) == 2_000
    assert max(batch.bytes for batch in batch_sizes) < 1.1 * BATCH_BYTES


def test_preserves_limit_configured_on_session(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, 1_000)
    configured_limit = session.conf.get(ARROW_BATCH_BYTES_KEY)
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == configured_limit


@pytest.mark.parametrize("query", [main_texts, nearest_vectors, secret_spans])
def test_results_are_independent_of_batch_limit(spark, query):
    session = spark.newSession()
    sample_dir = get_sample_data_dir("sf0.001")
    session.conf.set(ARROW_BATCH_BYTES_KEY, 10_000)
    assert values(query(session, sample_dir)) == values(query(spark, sample_dir))
