"""Line-level validation of source CSV files, so that one bad record does not fail a whole file."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.fields import parse_integer, parse_percentage, split_record
from slotcast.functions.nulls import nullify_tokens_sql
from slotcast.functions.times import parse_day, parse_time
from slotcast.operators.joins import skew_join
from slotcast.operators.ordering import with_running_totals
from slotcast.sources.files import fits_broadcast_threshold
from slotcast.sources.workspace import materialize

# Each parser returns null for invalid input. Fields without a parser remain strings.
FIELD_PARSERS = {
    "frozen_placement_id": parse_integer,
    "frozen_content_id": parse_integer,
    "impressions": parse_integer,
    "guarantee_percentage": parse_percentage,
    "metrics_day": parse_day,
    "metrics_hour": parse_time,
}
STATUSES = ("header", "blank", "malformed", "bad_value", "good")
QUARANTINE_COLUMNS = ("file_name", "file_line", "layout", "reason", "line_text")


@dataclass(frozen=True)
class FileLayout:
    """The fields of a file type, resolved by position or, if ``headed``, by the file's header row."""

    fields: tuple[str, ...]
    id_field: str = "frozen_placement_id"
    headed: bool = False


LAYOUTS = {
    "daily": FileLayout(
        ("frozen_placement_id", "metrics_day", "impressions"), headed=True
    ),
    "hourly": FileLayout(("frozen_placement_id", "impressions", "metrics_hour")),
    "hourly_swapped": FileLayout(
        ("frozen_placement_id", "metrics_hour", "impressions")
    ),
    "placement": FileLayout(
        (
            "frozen_placement_id",
            "frozen_content_id",
            "guarantee_percentage",
            "created_by",
        )
    ),
    "content": FileLayout(
        ("frozen_content_id", "component_name", "component_namespace", "created_by"),
        id_field="frozen_content_id",
    ),
    "properties": FileLayout(
        (
            "frozen_placement_id",
            "container_type",
            "container_id",
            "slot_names",
            "site",
            "start_date",
            "end_date",
        )
    ),
}


def read_extract_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a directory of files as extract lines, with a 1-based ``file_line`` number within each file.

    Large files are read in several blocks, so a line's number is derived from its block and its row ID.
    Row IDs are consecutive within a block, which avoids sorting the lines. They are materialized so that
    both passes see the same values.
    """
    raw_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines_df = materialize(raw_df)
    keys = ["file_name", "block"]
    blocks_df = materialize(
        lines_df.groupBy(*keys).agg(
            F.expr("count(*) AS lines"), F.expr("max(place) AS last_place")
        )
    )
    block_ends_df = with_running_totals(
        blocks_df, ["block"], {"last_line": "lines"}, within=["file_name"], buckets=[]
    )
    joined_df = skew_join(
        lines_df,
        block_ends_df.selectExpr(*keys, "last_line - last_place AS shift"),
        keys,
        spread_by="place",
    )
    return joined_df.select(
        F.expr("place + shift AS file_line"),
        "file_name",
        F.lit(layout).alias("layout"),
        "line_text",
    )


def validate_lines(lines_df: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Add the parsed fields of ``layouts``, a validation ``status`` and, for invalid lines, a ``reason``."""
    field_names = list(
        dict.fromkeys(name for layout in layouts.values() for name in layout.fields)
    )
    split_df = _with_field_positions(lines_df, layouts, field_names).withColumn(
        "fields", split_record(F.col("line_text"))
    )
    raw_df = split_df.withColumns(
        {f"raw_{name}": F.expr(f"get(fields, place_{name})") for name in field_names}
    )
    cleaned_df = raw_df.withColumns(
        {
            f"raw_{name}": F.expr(nullify_tokens_sql(f"raw_{name}"))
            for name in field_names
        }
    )
    parsers = {
        name: FIELD_PARSERS.get(name, lambda field: field) for name in field_names
    }
    parsed_df = cleaned_df.withColumns(
        {name: parse(cleaned_df[f"raw_{name}"]) for name, parse in parsers.items()}
    )

    id_expr = _build_layout_case_expr(
        {name: f"raw_{layout.id_field}" for name, layout in layouts.items()}
    )
    parse_error_cases = " ".join(
        f"WHEN raw_{name} IS NOT NULL AND {name} IS NULL THEN ('bad_value', 'unreadable {name}')"
        for name in field_names
    )
    validation_expr = f"""
        CASE WHEN file_line = header_line THEN ('header', NULL)
             WHEN line_text = '' THEN ('blank', NULL)
             WHEN layout NOT IN ({', '.join(map(repr, layouts))}) THEN ('malformed', 'unknown layout')
             WHEN field_count IS NULL THEN ('malformed', 'unusable header')
             WHEN fields IS NULL THEN ('malformed', 'broken quoting')
             WHEN size(fields) <> field_count THEN ('malformed', 'wrong field count')
             WHEN {id_expr} IS NULL THEN ('bad_value', 'no id')
             {parse_error_cases}
             ELSE ('good', NULL) END"""
    validated_df = parsed_df.withColumn("finding", F.expr(validation_expr))
    return validated_df.selectExpr(
        *lines_df.columns,
        *field_names,
        "finding.col1 AS status",
        "finding.col2 AS reason",
    )


def _with_field_positions(
    lines_df: DataFrame, layouts: Mapping[str, FileLayout], field_names: list[str]
) -> DataFrame:
    """Add ``header_line``, the expected ``field_count``, and each field's 0-based index as ``place_<field>``."""
    header_layouts = {name: layout for name, layout in layouts.items() if layout.headed}
    if header_layouts:
        headers_df = _parse_headers(lines_df, header_layouts)
        lines_df = skew_join(
            lines_df, headers_df, ["file_name", "layout"], "left", spread_by="file_line"
        )
    else:
        lines_df = lines_df.withColumn("header_line", F.expr("bigint(NULL)"))
    field_counts = {
        name: "header_count" if layout.headed else len(layout.fields)
        for name, layout in layouts.items()
    }
    column_exprs = {"field_count": _build_layout_case_expr(field_counts)}
    for field in field_names:
        column_exprs[f"place_{field}"] = _build_layout_case_expr(
            {
                name: f"header_{field}" if layout.headed else layout.fields.index(field)
                for name, layout in layouts.items()
                if field in layout.fields
            }
        )
    return lines_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def _parse_headers(
    lines_df: DataFrame, header_layouts: Mapping[str, FileLayout]
) -> DataFrame:
    """Return one row per file with a header. ``header_count`` is null unless each field appears exactly once."""
    first_lines_df = (
        lines_df.where(lines_df.layout.isin(*header_layouts))
        .groupBy("file_name", "layout")
        .agg(
            F.expr("min(file_line) AS header_line"),
            split_record(F.expr("min_by(line_text, file_line)")).alias("names"),
        )
    )
    is_valid_expr = _build_layout_case_expr(
        {
            name: " AND ".join(
                f"size(filter(names, name -> name = '{field}')) = 1"
                for field in layout.fields
            )
            for name, layout in header_layouts.items()
        }
    )
    field_names = dict.fromkeys(
        field for layout in header_layouts.values() for field in layout.fields
    )
    headers_df = first_lines_df.selectExpr(
        "file_name",
        "layout",
        "header_line",
        f"IF({is_valid_expr}, size(names), NULL) AS header_count",
        *(
            f"int(array_position(names, '{field}') - 1) AS header_{field}"
            for field in field_names
        ),
    )
    # Materializing gives the headers a known size, so they can be broadcast instead of shuffling the lines.
    return headers_df if fits_broadcast_threshold(lines_df) else materialize(headers_df)


def _build_layout_case_expr(values_by_layout: Mapping[str, object]) -> str:
    return f"CASE layout {' '.join(f'WHEN {name!r} THEN {value}' for name, value in values_by_layout.items())} END"
