import pytest
from pyspark.sql import functions as F

from slotcast.operators.joins import JOIN_TYPES, merge, skew_join
from slotcast.sources.files import get_input_bytes
from tests.support import assert_same_rows, make_df, values


def make_skewed_tables(spark):
    """Return a skewed fact table (a third key 0, a sixth null keys) and a lookup with duplicate and unmatched keys."""
    fact_df = spark.range(6_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END AS key", "id"
    )
    return fact_df, make_df(spark, key=[0, 0, None, *range(100, 700)], entry=range(603))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_matches_plain_join(either_spark, how):
    fact_df, lookup_df = make_skewed_tables(either_spark)
    assert_same_rows(
        skew_join(fact_df, lookup_df, "key", how, spread_by="id"),
        fact_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_spread_across_all_partitions(large_spark):
    fact_df, lookup_df = make_skewed_tables(large_spark)
    joined_pdf = (
        skew_join(fact_df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    partition_fractions = joined_pdf[joined_pdf.key == 0].task.value_counts(
        normalize=True
    )
    assert len(partition_fractions) == 3 and partition_fractions.max() < 0.7


def test_int_and_bigint_join_keys_match(large_spark):
    fact_df, lookup_df = make_skewed_tables(large_spark)
    int_lookup_df = lookup_df.withColumn("key", lookup_df.key.cast("int"))
    assert (
        skew_join(fact_df, int_lookup_df, "key").count()
        == fact_df.join(int_lookup_df, "key").count()
    )


def test_only_small_lookup_is_broadcast(spark, large_spark, capsys):
    skew_join(*make_skewed_tables(spark), "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    skew_join(*make_skewed_tables(large_spark), "key").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_medium_lookup_uses_shuffled_hash_join(spark, tmp_path, capsys):
    session = spark.newSession()
    for name, df in zip(("rows", "lookup"), make_skewed_tables(session)):
        df.coalesce(1).write.parquet(str(tmp_path / name))
    fact_df, lookup_df = (
        session.read.parquet(str(tmp_path / name)) for name in ("rows", "lookup")
    )
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", get_input_bytes(lookup_df) // 2
    )
    joined_df = skew_join(fact_df, lookup_df, "key")
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key"))


def test_overlapping_columns_get_suffixes(spark):
    merged_df = merge(
        make_df(spark, key=[1], author=["a"]),
        make_df(spark, key=[1], author=["b"]),
        "key",
    )
    assert merged_df.first().asDict() == {"key": 1, "author_x": "a", "author_y": "b"}


def test_null_keys_match_only_in_null_safe_join(either_spark):
    left = make_df(either_spark, key=["", None], a=[1, 2])
    right = make_df(either_spark, key=["k", None], b=[3, 4])
    assert values(merge(left, right, "key")) == []
    merged_df = merge(left, right, "key", "full", null_keys_match=True)
    assert values(merged_df) == [(None, 2, 4), ("", 1, None), ("k", None, 3)]


@pytest.mark.parametrize(
    ("key", "how", "message"),
    [(None, "inner", "needs a key"), ("id", "cross", "unknown join")],
)
def test_invalid_arguments_are_rejected(spark, key, how, message):
    with pytest.raises(ValueError, match=message):
        merge(spark.range(1), spark.range(1), key, how)
