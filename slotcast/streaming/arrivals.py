"""Read an extract as a stream of micro-batches."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.sources.files import Location, get_input_bytes
from slotcast.sources.tables import Extracts, nullify_non_finite
from slotcast.sources.workspace import REPORT_FILE, Output, write_report, scratch_scope

DEFAULT_BATCHES = 3
# Session config key for the maximum input bytes per batch, and its default.
BATCH_BYTES_SETTING = "spark.slotcast.maxBatchBytes"
MAX_BATCH_BYTES = 32 * 2**30
_MIN_FILE_BYTES = 256 * 2**10
_TARGET_FILE_BYTES = 128 * 2**20


def process_available_batches(
    extracts: Extracts,
    extract_name: str,
    columns: tuple[str, ...],
    state_dir: Location,
    batch_handler: Callable[[DataFrame, str], None],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Stream the given columns of an extract to ``batch_handler`` until all available data is processed.

    The checkpoint in ``state_dir`` tracks processed files, so later calls handle only new ones. An
    interrupted batch is replayed under the same name, so ``batch_handler`` must be idempotent per
    batch name. Any scratch tables it materializes are deleted after each batch.

    Each batch is limited to an equal share of the extract's bytes and to ``spark.slotcast.maxBatchBytes``,
    but includes at least one file. Only a Parquet directory can receive new data. Any other extract is
    staged once as Parquet files and replayed in ascending ranges of the first column, which must be numeric.
    """
    if batches < 1:
        raise ValueError(f"the number of batches must be positive, not {batches}")
    spark = extracts.spark
    df = extracts.read(extract_name, *columns)
    source = extracts.locate(extract_name)
    input_bytes = get_input_bytes(df)
    batches = max(
        batches,
        math.ceil(
            input_bytes / int(spark.conf.get(BATCH_BYTES_SETTING, str(MAX_BATCH_BYTES)))
        ),
    )
    # By default Spark skips files a week older than the newest one, but late files must be processed too.
    reader = spark.readStream.schema(df.schema).option("maxFileAge", "36500d")
    if source.name.endswith(".csv") or not source.is_folder():
        staging_output = Output(state_dir / "arrivals")
        if not staging_output.current():
            _write_batch_files(df, batches, staging_output)
        source = staging_output.require()
        files_per_batch = (source / REPORT_FILE).read_json()["files_per_batch"]
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
    else:
        reader = reader.option(
            "maxBytesPerTrigger", max(1, math.ceil(input_bytes / batches))
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(nullify_non_finite(batch_df), f"batch {batch_id}")

    writer = (
        reader.parquet(source.path)
        .select(*columns)
        .writeStream.foreachBatch(handle_batch)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=(state_dir / "checkpoint").path
    ).awaitTermination()


def _write_batch_files(df: DataFrame, batches: int, staging_output: Output) -> None:
    """Write the batches sequentially, because the file source orders files by modification time."""
    batch_bytes = get_input_bytes(df) // batches
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1,
        min(parallelism, batch_bytes // _MIN_FILE_BYTES),
        batch_bytes // _TARGET_FILE_BYTES,
    )
    # Range partitioning would sample different bounds on each run; quantiles make the batches reproducible.
    order_col = quoted(df.columns[0])
    quantiles = ", ".join(f"{(i + 1) / batches}D" for i in range(batches))
    (upper_bounds,) = df.selectExpr(
        f"percentile_approx({order_col}, array({quantiles}), 1000)"
    ).first()
    cumulative_filters = [
        "false",
        *(
            f"coalesce({order_col} <= {bound}, true)"
            for bound in (upper_bounds or [])[:-1]
        ),
        "true",
    ]
    partition_id = F.expr(
        f"int(pmod(xxhash64({quoted(*df.columns)}), {files_per_batch}))"
    )
    with staging_output.new_version() as version:
        for batch_id, (previous_filter, current_filter) in enumerate(
            pairwise(cumulative_filters)
        ):
            batch_df = df.where(f"{current_filter} AND NOT {previous_filter}")
            batch_df.repartitionById(files_per_batch, partition_id).write.parquet(
                (version / f"batch-{batch_id:06d}").path
            )
        write_report(
            version,
            batches=len(cumulative_filters) - 1,
            files_per_batch=files_per_batch,
        )
