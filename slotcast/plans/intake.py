"""Extract ingestion: read, validate, clean and merge delivered extracts.

The readers load raw lines from the ``extract_lines`` table or from a directory of files.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.nulls import UNKNOWN
from slotcast.functions.times import parse_day
from slotcast.operators.cleaning import fill_with_zero, impute
from slotcast.session import cached, together
from slotcast.sources.csv_files import (
    create_csv_writer,
    infer_types,
    read_csv_text,
    cast_columns,
)
from slotcast.sources.extract_lines import (
    LAYOUTS,
    QUARANTINE_COLUMNS,
    STATUSES,
    FileLayout,
    validate_lines,
    read_extract_lines,
)
from slotcast.sources.growing_tables import (
    SegmentedTable,
    UpsertTable,
    collect_distinct_names,
)
from slotcast.sources.tables import KEY_COLUMNS, SCHEMAS, Extracts, nullify_non_finite
from slotcast.sources.workspace import (
    Workspace,
    write_report,
    create_scratch_dir,
    scratch_scope,
)

MERGED_SCHEMA = "frozen_placement_id bigint, metrics_day date, metric_line bigint, extract_name string, impressions bigint"
# Weeks run Monday to Sunday to match the extract boundaries. Offset by 3 because the Unix epoch was a Thursday.
_WEEK_INDEX_SQL = "floor((unix_date(metrics_day) + 3) / 7)"


def read_headed_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Read daily metric files into a typed table using their headers, quarantining invalid lines."""
    return _load_extract(
        spark,
        data_dir,
        work_dir,
        files_dir,
        {"daily": LAYOUTS["daily"]},
        "daily_metrics",
    )


def read_positional_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_dir: str | None = None,
    column_order: Sequence[str] = LAYOUTS["hourly"].fields,
) -> DataFrame:
    """Read headerless hourly metric files in either layout into a single typed table.

    ``column_order`` applies to the 'hourly' layout and to the files in ``files_dir``.
    """
    fields = LAYOUTS["hourly"].fields
    if sorted(column_order) != sorted(fields):
        raise ValueError(f"the column order must name {', '.join(fields)} once each")
    layouts = {
        "hourly": FileLayout(tuple(column_order)),
        "hourly_swapped": LAYOUTS["hourly_swapped"],
    }
    metrics_df = _load_extract(
        spark, data_dir, work_dir, files_dir, layouts, "hourly_metrics"
    )
    return metrics_df.selectExpr("file_line", "file_name", *fields)


def read_content_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Read headerless content files with quoted text, converting null tokens to nulls."""
    return _load_extract(
        spark,
        data_dir,
        work_dir,
        files_dir,
        {"content": LAYOUTS["content"]},
        "contents",
    )


def read_placement_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Read headerless placement files, replacing 'missing' guarantees and all nulls with zero."""
    layouts = {"placement": LAYOUTS["placement"]}
    return _load_extract(
        spark, data_dir, work_dir, files_dir, layouts, "placements", zero_fill=True
    )


def validate_extracts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_dir: str | None = None,
    layout: str = "daily",
) -> DataFrame:
    """Validate each delivered file against its layout, quarantine invalid lines and report line counts by status.

    ``layout`` applies to the files in ``files_dir``.
    """
    lines = (
        read_extract_lines(spark, files_dir, layout)
        if files_dir
        else Extracts(spark, data_dir).read("extract_lines")
    )
    # Aggregate valid lines into counts but keep row-level detail for invalid ones, so the text is parsed only once.
    detail_cols = [
        F.expr(f"IF(reason IS NULL, NULL, {name}) AS {name}")
        for name in ("file_line", "line_text")
    ]
    results_df = (
        validate_lines(lines, LAYOUTS)
        .groupBy("file_name", "layout", "status", "reason", *detail_cols)
        .count()
    )
    workspace = Workspace(spark, work_dir)
    with cached(results_df):
        invalid_df = results_df.where("reason IS NOT NULL").selectExpr(
            *QUARANTINE_COLUMNS
        )
        report_df = results_df.groupBy("file_name", "layout").agg(
            F.expr("sum(count) AS total_lines"),
            *(
                F.expr(f"sum(IF(status = '{status}', count, 0)) AS {status}_lines")
                for status in STATUSES
            ),
        )
        workspace.output("validation/quarantine").write(invalid_df)
        return workspace.output("validation/report").write(report_df)


def clean_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    extract: str = "placement_properties",
    columns: Sequence[str] = (),
    text_fill: str | None = None,
) -> DataFrame:
    """Impute an extract's numeric nulls with the median and string nulls with the mode, then save it as CSV.

    ``extract`` names either an extract declared in ``SCHEMAS`` or a headerless CSV file in the data
    directory, which also requires ``columns``. ``text_fill`` is a constant to use instead of the mode.
    """
    extracts = Extracts(spark, data_dir)
    if extract in SCHEMAS:
        df = extracts.read(extract, *columns)
    elif extract and columns:
        raw_df = read_csv_text(spark, (extracts.folder / extract).path, columns)
        df = nullify_non_finite(cast_columns(raw_df, infer_types(raw_df)))
    else:
        raise ValueError("name a declared extract, or a file together with its columns")
    cleaned_df = impute(df, KEY_COLUMNS.get(extract, ()), text_fill)
    with Workspace(spark, work_dir).output(f"clean/{extract}").new_version() as version:
        create_csv_writer(cleaned_df).save(version.path)
    return cleaned_df


def clean_extract_with_constant(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute placement properties with medians and the sentinel 'unknown_flag', so missing strings stay identifiable."""
    return clean_extract(spark, data_dir, work_dir, text_fill=UNKNOWN)


def get_merged_metrics_table(workspace: Workspace) -> UpsertTable:
    """Return the target table of :func:`merge_metric_extracts`, which is safe to read during a merge."""
    return UpsertTable(
        workspace / "merged_metrics",
        MERGED_SCHEMA,
        _WEEK_INDEX_SQL,
        _deduplicate_metric_lines,
    )


def get_undated_quarantine_table(workspace: Workspace) -> SegmentedTable:
    """Return the quarantine table of :func:`merge_metric_extracts`, with one segment per extract."""
    return SegmentedTable(
        workspace / "merged_metrics_quarantine", SCHEMAS["placement_metrics"]
    )


def merge_metric_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping metric extracts sequentially, keeping the latest record per placement and day.

    Records without a parseable date are quarantined. Previously merged extracts are skipped.
    The source metrics are scanned three times, regardless of the number of extracts.
    """
    workspace = Workspace(spark, work_dir)
    target_table = get_merged_metrics_table(workspace)
    quarantine_table = get_undated_quarantine_table(workspace)
    metrics_df = Extracts(spark, data_dir).read("placement_metrics")
    parsed_day = parse_day(F.col("metrics_day"))

    weeks_by_extract = defaultdict(list)
    days_df = (
        metrics_df.select("extract_name", "metrics_day")
        .distinct()
        .withColumn("metrics_day", parsed_day)
    )
    for extract, week in collect_distinct_names(
        days_df, f"(extract_name, coalesce({_WEEK_INDEX_SQL}, 0))"
    ):
        weeks_by_extract[extract].append(week)
    pending_extracts = [
        extract for extract in weeks_by_extract if not target_table.has(extract)
    ]
    latest_df = metrics_df.groupBy(
        "extract_name", "frozen_placement_id", "metrics_day"
    ).agg(*_latest_value_aggregates("impressions"))
    valid_df = latest_df.withColumn("metrics_day", parsed_day).dropna(
        subset="metrics_day"
    )
    with scratch_scope():
        staging_table = SegmentedTable(create_scratch_dir(spark), MERGED_SCHEMA)
        together(
            spark,
            lambda: quarantine_table.append_each(
                metrics_df.where(parsed_day.isNull()), "extract_name", weeks_by_extract
            ),
            lambda: staging_table.append_each(
                valid_df, "extract_name", pending_extracts
            ),
        )
        for extract in pending_extracts:
            target_table.upsert(
                extract, staging_table.read([extract]), weeks_by_extract[extract]
            )
    return target_table.read()


def _latest_value_aggregates(*columns: str) -> list[Column]:
    return [
        F.expr(f"max_by({name}, metric_line) AS {name}")
        for name in ("metric_line", *columns)
    ]


def _deduplicate_metric_lines(lines: DataFrame) -> DataFrame:
    # Each key has at most one existing and one incoming row, so partial aggregation before the shuffle would not help.
    key_cols = ("frozen_placement_id", "metrics_day")
    return (
        lines.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(*_latest_value_aggregates("extract_name", "impressions"))
    )


def _load_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    files_dir: str | None,
    layouts: Mapping[str, FileLayout],
    name: str,
    zero_fill: bool = False,
) -> DataFrame:
    """Read and ingest the lines matching ``layouts``. Files in ``files_dir`` use the first layout."""
    if files_dir:
        lines = read_extract_lines(spark, files_dir, next(iter(layouts)))
    else:
        lines = Extracts(spark, data_dir).read("extract_lines")
        lines = lines.where(lines.layout.isin(*layouts))
    return ingest_lines(lines, layouts, Workspace(spark, work_dir), name, zero_fill)


def ingest_lines(
    lines: DataFrame,
    layouts: Mapping[str, FileLayout],
    workspace: Workspace,
    name: str,
    zero_fill: bool = False,
) -> DataFrame:
    """Write the good lines to ``outcome=table`` and the bad ones to ``outcome=quarantine``, in one pass.

    The ``layouts`` share their fields. Returns the typed table.
    """
    first_layout = next(iter(layouts.values()))
    validated_df = validate_lines(lines, layouts)
    if zero_fill:
        validated_df = fill_with_zero(validated_df, first_layout.fields)
    classified_df = validated_df.selectExpr(
        "file_line",
        "file_name",
        *first_layout.fields,
        *(
            f"IF(status = 'good', NULL, {column}) AS {column}"
            for column in ("layout", "reason", "line_text")
        ),
        "CASE WHEN status = 'good' THEN 'table' WHEN status IN ('header', 'blank') THEN 'skipped'"
        " ELSE 'quarantine' END AS outcome",
    )
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}_lines")
        for outcome in ("table", "quarantine")
    )
    with workspace.output(f"intake/{name}").new_version() as version:
        classified_df.observe(observation, *count_exprs).write.partitionBy(
            "outcome"
        ).parquet(version.path)
        write_report(version, **observation.get)
        table_dir = version / "outcome=table"
        table_dir.make_folder()
    return workspace.spark.read.schema(
        classified_df.schema[: 2 + len(first_layout.fields)]
    ).parquet(table_dir.path)
