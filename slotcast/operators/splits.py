"""Chunking of consecutive rows, and train/validation split strategies."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    build_serial_buckets,
)
from slotcast.sources.files import (
    get_input_bytes,
    is_simple_scan,
    fits_broadcast_threshold,
)
from slotcast.sources.workspace import materialize

DEFAULT_CHUNK_SIZE = 250_000
DEFAULT_SEED = 123
EARLY_STOP_CHUNKS = 11
TEST_FRACTION = Fraction(1, 5)
# Holding out entire placements measures how well a model generalizes to unseen ones.
IS_HELD_OUT_PLACEMENT = "(frozen_placement_id % 5 = 0)"

# SQL template for each strategy; {filled} is the cumulative row count at the end of the chunk, assuming it is full.
SPLIT_STRATEGIES = {
    "continuous": "IF({filled} = row_count, 'unused', IF({filled} < row_count, 'train', 'validate'))",
    "mod10": "IF(chunk_no % 10 = 0, 'validate', 'train')",
    "prefix75": "IF(4 * {filled} <= 3 * row_count, 'train', 'validate')",
}


def with_file_order_numbers(
    df: DataFrame, order_by: Sequence[str], reused: bool = False
) -> DataFrame:
    """Add ``row_no`` and ``row_count``. The first ``order_by`` column must be a line number.

    With ``reused``, the result is cheap to re-read and callers need not materialize it.
    """
    return with_row_numbers(
        df, order_by, buckets=build_serial_buckets(df, order_by[0]), reused=reused
    )


def with_chunk_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    reused: bool = False,
) -> DataFrame:
    """Number the rows in file order and add a 1-based ``chunk_no``. Only the last chunk can be partial."""
    if chunk_size < 1:
        raise ValueError(f"the chunk size must be positive, not {chunk_size}")
    return with_file_order_numbers(df, order_by, reused).withColumn(
        "chunk_no", F.expr(f"(row_no - 1) div {chunk_size} + 1")
    )


def chunk_role(strategy: str, chunk_size: int) -> Column:
    """Return the role that a split strategy assigns to each row of :func:`with_chunk_numbers`.

    'mod10' validates on every tenth chunk and 'prefix75' on all chunks after the first 75%.
    'continuous' validates on the last chunk if it is partial; a full last chunk is marked 'unused'.
    """
    if strategy not in SPLIT_STRATEGIES:
        raise ValueError(
            f"unknown split strategy {strategy!r}; choose one of {', '.join(SPLIT_STRATEGIES)}"
        )
    return F.expr(SPLIT_STRATEGIES[strategy].format(filled=f"chunk_no * {chunk_size}"))


def with_chunk_roles(
    df: DataFrame,
    order_by: Sequence[str],
    chunk_size: int,
    strategy: str,
    reused: bool = False,
) -> DataFrame:
    """Split the rows into chunks and add each chunk's ``role``."""
    return with_chunk_numbers(df, order_by, chunk_size, reused).withColumn(
        "role", chunk_role(strategy, chunk_size)
    )


def in_early_stop() -> Column:
    """Return whether the row's chunk is read by a trial run that stops early."""
    return F.expr(f"chunk_no <= {EARLY_STOP_CHUNKS}")


def with_random_row_numbers(
    df: DataFrame, key_cols: Sequence[str], seed: int, per_chunk: bool = False
) -> DataFrame:
    """Add ``row_no`` and ``row_count``, ordered by a seeded hash of the unique ``key_cols``, globally or per chunk."""
    hashed_df = _with_seeded_hash(df, key_cols, seed)
    if per_chunk:
        return with_row_numbers(
            hashed_df, ["_draw", *key_cols], within=["chunk_no"], buckets=[]
        ).drop("_draw")
    return with_row_numbers(
        hashed_df, ["_draw", *key_cols], buckets=[_hash_bucket_sql(df)]
    ).drop("_draw")


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    test_share: Fraction = TEST_FRACTION,
    per_chunk: bool = False,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_share`` of the rows, rounded up, and 'train' for the rest.

    Rows are sampled by a seeded hash of their unique ``key_cols``, so the result is independent of row
    order and partitioning. With ``per_chunk``, the split is stratified by chunk.
    """
    if not (per_chunk or fits_broadcast_threshold(df)):
        return _split_at_hash_cutoff(
            df if is_simple_scan(df) else materialize(df), key_cols, seed, test_share
        )
    ranked_df = with_random_row_numbers(df, key_cols, seed, per_chunk)
    is_test = (
        f"(row_no - 1) * {test_share.denominator} < row_count * {test_share.numerator}"
    )
    return ranked_df.withColumn(
        "split", F.expr(f"IF({is_test}, 'test', 'train')")
    ).drop("row_no", "row_count")


def _split_at_hash_cutoff(
    df: DataFrame, key_cols: Sequence[str], seed: int, test_share: Fraction
) -> DataFrame:
    """Compute :func:`random_split` without a full shuffle. Only the hash bucket containing the cutoff is sorted."""
    hashed_df = _with_seeded_hash(df, key_cols, seed).withColumn(
        "_bucket", F.expr(_hash_bucket_sql(df))
    )
    bucket_counts_df = materialize(hashed_df.groupBy("_bucket").count())
    cumulative_df = with_running_totals(
        bucket_counts_df,
        ["_bucket"],
        {"reached": "count"},
        buckets=["shiftright(_bucket, 12)"],
    )
    test_size_sql = f"(reached_total * {test_share.numerator} + {test_share.denominator - 1}) div {test_share.denominator}"
    remaining_df = cumulative_df.selectExpr(
        "_bucket", "count", f"{test_size_sql} - (reached - count) AS wanted"
    )
    # All buckets before the cutoff go to the test set. If there is no cutoff bucket, every bucket does.
    cutoff_bucket, cutoff_rank = remaining_df.where("wanted <= count").select(
        "_bucket", "wanted"
    ).orderBy("_bucket").first() or (2**62, 0)
    rank_sql = (
        f"row_number() OVER (PARTITION BY _bucket ORDER BY _draw, {quoted(*key_cols)})"
    )
    other_buckets_df = hashed_df.where(f"_bucket <> {cutoff_bucket}").withColumn(
        "split", F.expr(f"IF(_bucket < {cutoff_bucket}, 'test', 'train')")
    )
    cutoff_df = hashed_df.where(f"_bucket = {cutoff_bucket}").withColumn(
        "split", F.expr(f"IF({rank_sql} <= {cutoff_rank}, 'test', 'train')")
    )
    return other_buckets_df.unionByName(cutoff_df).drop("_draw", "_bucket")


def _with_seeded_hash(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn("_draw", F.expr(f"xxhash64({seed}L, {quoted(*key_cols)})"))


def _hash_bucket_sql(df: DataFrame) -> str:
    """Return SQL that buckets hashes by leading bits. Hashes are uniform, so each bucket holds about 64 KiB of input."""
    num_bits = min(max(get_input_bytes(df).bit_length() - 16, 6), 22)
    return f"shiftright(_draw, {64 - num_bits})"
