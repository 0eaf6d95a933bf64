"""The warehouse extracts and their declared schemas."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.functions.nulls import finite_or_null
from slotcast.operators.ordering import with_row_numbers
from slotcast.sources.csv_files import read_csv_text, cast_columns
from slotcast.sources.files import Location, list_input_files

SCHEMAS = {
    "placement_metrics": (
        "metric_line bigint, extract_name string, frozen_placement_id bigint, metrics_day string, impressions bigint"
    ),
    "hourly_metrics": "hour_line bigint, frozen_placement_id bigint, impressions bigint, metrics_hour string",
    "placement_metadata": (
        "frozen_placement_id bigint, frozen_content_id bigint, creative_id bigint, guarantee_percentage double, "
        "created_by string"
    ),
    "placement_properties": (
        "property_line bigint, frozen_placement_id bigint, container_type string, container_id string, "
        "slot_names string, merchant_id string, site string, weblab string, bullseye bigint, is_recognized string, "
        "parent_browse_nodes string, store_names string, start_date string, end_date string, language string, "
        "customer_targeting string"
    ),
    "content_metadata": (
        "frozen_content_id bigint, component_name string, component_namespace string, "
        "component_display_name string, created_by string"
    ),
    "creative_metadata": "creative_id bigint, intent string, objective string",
    "content_language": "frozen_content_id bigint, language_code string",
    "prediction_log": (
        "run_name string, learning_type string, chunk_no bigint, frozen_placement_id bigint, actual bigint, "
        "prediction double"
    ),
    "extract_lines": "file_line bigint, file_name string, layout string, line_text string",
    "known_containers": "container_id string",
    "category_values": "column_name string, category string",
    "non_marketing_components": "component_name string",
}

# The numeric key columns of each extract. They are never null.
KEY_COLUMNS = {
    "placement_metrics": ("metric_line", "frozen_placement_id"),
    "hourly_metrics": ("hour_line", "frozen_placement_id"),
    "placement_metadata": ("frozen_placement_id",),
    "placement_properties": ("property_line", "frozen_placement_id"),
    "content_metadata": ("frozen_content_id",),
    "creative_metadata": ("creative_id",),
    "content_language": ("frozen_content_id",),
    "prediction_log": ("chunk_no", "frozen_placement_id"),
    "extract_lines": ("file_line",),
}


def get_declared_types(name: str) -> dict[str, str]:
    """Return an extract's column names mapped to their types, in schema order."""
    if name not in SCHEMAS:
        raise ValueError(
            f"unknown extract {name!r}; the known ones are {', '.join(SCHEMAS)}"
        )
    return dict(field.split() for field in SCHEMAS[name].split(", "))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since every job treats them as missing."""
    double_cols = {
        name: finite_or_null(df[quoted(name)])
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


class Extracts:
    """A directory of extracts, each stored as ``<name>.parquet`` or as ``<name>.csv`` with a header row.

    ``files`` overrides the path of an extract with a file or directory, either absolute or relative to
    ``base_path``. CSV extracts may omit the line number, which is then derived from file order, and
    ``extract_name``, which defaults to the file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        files: Mapping[str, str] | None = None,
    ):
        if not base_path:
            raise ValueError("the folder of the extracts is required")
        self.spark = spark
        self.folder = Location(spark, str(base_path))
        self._files = dict(files or {})

    def locate(self, name: str) -> Location:
        """Resolve the location of an extract. Raise ``FileNotFoundError`` if it does not exist."""
        override_path = self._files.get(name)
        if override_path is None:
            candidates = [self.folder / f"{name}.parquet", self.folder / f"{name}.csv"]
        elif override_path.startswith("/") or ":/" in override_path:
            candidates = [Location(self.spark, override_path)]
        else:
            candidates = [self.folder / override_path]
        for candidate in candidates:
            if candidate.exists():
                return candidate
        raise FileNotFoundError(
            f"extract {name} is absent: there is no {candidates[0]}"
        )

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns (default: all) with their declared types. Raise ``ValueError`` if any is missing."""
        declared_types = get_declared_types(name)
        _require_columns(
            name, [column for column in columns if column not in declared_types]
        )
        column_types = {
            column: declared_types[column] for column in columns or declared_types
        }
        location = self.locate(name)
        read_fn = (
            self._read_csv if location.name.endswith(".csv") else self._read_parquet
        )
        return nullify_non_finite(read_fn(name, location, column_types))

    def _read_parquet(
        self, name: str, location: Location, column_types: dict[str, str]
    ) -> DataFrame:
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in column_types.items()
        )
        df = self.spark.read.schema(schema).parquet(location.path)
        # With an explicit schema, Spark silently reads a missing column as nulls, so check a file's footer.
        if files := list_input_files(df):
            first_file = Location(self.spark, unquote(files[0]))
            non_partition_cols = [
                column
                for column in column_types
                if f"/{column}=" not in first_file.path
            ]
            _require_columns(
                name, first_file.lacking_parquet_columns(non_partition_cols)
            )
        # Spark appends partition columns at the end, even if they were not requested.
        return df if df.columns == list(column_types) else df.select(*column_types)

    def _read_csv(
        self, name: str, location: Location, column_types: dict[str, str]
    ) -> DataFrame:
        df = read_csv_text(
            self.spark, location.path, line_breaks=not name.endswith("_metrics")
        )
        if "extract_name" not in df.columns:
            df = df.withColumn("extract_name", F.col("_metadata.file_name"))
        for line_col in (
            column
            for column in column_types
            if column.endswith("_line") and column not in df.columns
        ):
            sort_key = F.expr(
                "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
            )
            df = with_row_numbers(
                df.withColumn("_place", sort_key), ["_place"]
            ).withColumn(line_col, F.expr("string(row_no)"))
        _require_columns(
            name, [column for column in column_types if column not in df.columns]
        )
        return cast_columns(df, column_types)


def _require_columns(name: str, missing_columns: list[str]) -> None:
    if missing_columns:
        raise ValueError(f"extract {name} has no column {', '.join(missing_columns)}")
