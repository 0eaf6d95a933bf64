"""Equi-joins and repartitioning helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.session import get_shuffle_partitions
from slotcast.sources.files import file_bytes, get_input_bytes, fits_broadcast_threshold

JOIN_TYPES = ("inner", "left", "right", "full")

_MAX_HOT_KEYS = 1_024
_MAX_SALTS = 4_096
# Sampling about this much input per salt is enough to detect hot keys.
_SAMPLE_BYTES = 32 * 2**10
_MIN_SAMPLE_FRACTION = 1e-6
# A grouping key is hot if it occurs at least this many times in a sample of this many times _SAMPLE_BYTES.
_GROUPING_SAMPLE_SIZE = 256
# Spark reads at least 4 MiB per task, though a sixteenth of that can hold 40,000 metric lines.
_FILE_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 256 * 2**10
# This much Parquet input can expand 50x in a task that joins, sorts or aggregates it.
_SHUFFLED_TASK_BYTES = 4 * 2**20

# Cache hot keys so that the same plan over input of the same size is sampled only once.
_MAX_HOT_KEY_CACHE_ENTRIES = 4_096
_hot_key_cache: dict[tuple[int, int, int], list[int]] = {}


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, on, how)`` when the join keys of ``df`` may be heavily skewed.

    A lookup table known to be small is broadcast, so ``df`` is not shuffled. Otherwise hot keys
    are salted across many tasks, and only the matching lookup rows are replicated.
    The salt is a hash of ``spread_by``, or of the whole row, so it is deterministic across task retries.
    If ``df`` is the result of another join, pass ``keys_from`` to sample that table for hot keys instead.

    The size of ``lookup_df`` is estimated from its input, so materialize it first if its plan multiplies rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("right", "full"):
        # Broadcast and salted joins replicate lookup rows, so no single task can tell that one is unmatched.
        joined_df = skew_join(
            df,
            lookup_df,
            keys,
            "inner" if how == "right" else "left",
            spread_by,
            keys_from,
        )
        unmatched_df = lookup_df.join(df.select(*keys).distinct(), keys, "left_anti")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    if fits_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if fits_broadcast_threshold(df):
        return df.join(lookup_df, keys, how)
    return _salted_join(
        df,
        lookup_df,
        keys,
        how,
        [spread_by] if spread_by else df.columns,
        keys_from or df,
    )


def repartition_for_parallelism(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition ``df`` if its input files are so small that the default splits would leave cores idle.

    This is useful before a join that widens narrow rows. Large inputs are returned unchanged.
    """
    input_bytes = get_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, spread_by)
        if num_partitions >= 2 * (1 + input_bytes // _FILE_SPLIT_BYTES)
        else df
    )


def estimate_shuffle_partitions(*dfs: DataFrame) -> int | None:
    """Return a shuffle partition count that bounds task size as ``dfs`` grow, or None if Spark's default suffices.

    Spark coalesces shuffle partitions by compressed size, which can leave a task with millions of rows to sort.
    ``spark.slotcast.taskBytes`` sets the target input file bytes per task.
    """
    spark = dfs[0].sparkSession
    num_tasks = sum(map(file_bytes, dfs)) // int(
        spark.conf.get("spark.slotcast.taskBytes", str(_SHUFFLED_TASK_BYTES))
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_for_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large ``df`` for a window partitioned by ``keys``, which must not be skewed."""
    return (
        df.repartition(num_tasks, *keys)
        if keys and (num_tasks := estimate_shuffle_partitions(df))
        else df
    )


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large ``df`` for a group-by on ``keys`` that may be nearly unique.

    Map-side aggregation on such keys would spill while barely reducing the data, so the shuffle comes first.
    If there is a hot key, ``df`` is returned unchanged so that its rows are combined before the shuffle.
    """
    if not (num_tasks := estimate_shuffle_partitions(df)):
        return df
    hot_keys = _find_hot_keys(
        df.selectExpr(f"xxhash64({quoted(*keys)}) AS key"),
        num_tasks,
        _GROUPING_SAMPLE_SIZE,
    )
    return df if hot_keys else df.repartition(num_tasks, *keys)


def merge(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str] | None,
    how: str = "inner",
    *,
    null_keys_match: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Join on shared key columns, adding the suffixes _x and _y to overlapping non-key columns.

    ``left_df`` is the side with repeated keys. Set ``null_keys_match`` for a null-safe join.
    """
    if not on:
        raise ValueError("a join needs a key")
    if how not in JOIN_TYPES:
        raise ValueError(
            f"unknown join kind {how!r}; choose one of {', '.join(JOIN_TYPES)}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    overlapping_cols = [
        name
        for name in left_df.columns
        if name in right_df.columns and name not in keys
    ]
    left_df = left_df.withColumnsRenamed(
        {name: f"{name}_x" for name in overlapping_cols}
    )
    right_df = right_df.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_cols}
    )
    if not null_keys_match:
        return skew_join(left_df, right_df, keys, how, spread_by)
    # Wrap each key in an array to make the join null-safe: array(NULL) equals array(NULL).
    wrapped_keys = {key: F.array(key) for key in keys}
    joined_df = skew_join(
        left_df.withColumns(wrapped_keys),
        right_df.withColumns(wrapped_keys),
        keys,
        how,
        spread_by,
    )
    return joined_df.withColumns({key: joined_df[key][0] for key in keys})


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: list[str],
    keys_from: DataFrame,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = min(4 * num_partitions, _MAX_SALTS)
    # Hashes depend on the data type, so cast the keys on both sides to their types in df.
    dtypes = dict(df.dtypes)
    key_hash_sql = f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in keys)})"
    hot_keys = _find_hot_keys(
        keys_from.selectExpr(f"{key_hash_sql} AS key"), num_partitions, num_salts
    )
    num_tasks = estimate_shuffle_partitions(df, lookup_df)

    def maybe_repartition(side_df: DataFrame, *columns: str) -> DataFrame:
        return side_df.repartition(num_tasks, *columns) if num_tasks else side_df

    if not hot_keys:
        return maybe_repartition(df, *keys).join(
            maybe_repartition(lookup_df, *keys), keys, how
        )
    salt_count_sql = f"IF({key_hash_sql} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)}), {num_salts}L, 1L)"
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({quoted(*spread_by)}), {salt_count_sql})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {salt_count_sql} - 1))")
    )
    salted_df = maybe_repartition(salted_df, *keys, "_salt")
    replicated_df = maybe_repartition(replicated_df, *keys, "_salt")
    if how == "inner" and fits_broadcast_threshold(
        lookup_df, shared_by=num_tasks or num_partitions
    ):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    hashes_df: DataFrame, num_partitions: int, num_salts: int
) -> list[int]:
    """Return the most frequent key hashes in a sample. They only affect partitioning, never the join result."""
    input_bytes = get_input_bytes(hashes_df)
    cache_key = (hashes_df.semanticHash(), input_bytes, num_partitions)
    if (hot_keys := _hot_key_cache.get(cache_key)) is None:
        fraction = min(
            1.0,
            max(_MIN_SAMPLE_FRACTION, num_salts * _SAMPLE_BYTES / max(input_bytes, 1)),
        )
        counts_df = (
            hashes_df.sample(fraction, seed=0)
            .groupBy("key")
            .count()
            .where(f"count >= {num_salts}")
        )
        hot_keys = [
            row.key
            for row in counts_df.orderBy(F.desc("count")).take(
                min(2 * num_partitions, _MAX_HOT_KEYS)
            )
        ]
        if len(_hot_key_cache) >= _MAX_HOT_KEY_CACHE_ENTRIES:
            _hot_key_cache.clear()
        _hot_key_cache[cache_key] = hot_keys
    return hot_keys
