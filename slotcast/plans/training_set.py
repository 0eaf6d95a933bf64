"""Build the daily training table: metric lines enriched with placement, content and creative attributes.

The four dimension extracts are joined first, into one *profile* per property line. Null filling and
container label encoding are applied to the profiles, so the much larger metrics table is joined only once.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import create_literal_df
from slotcast.functions.nulls import ALL_CUSTOMERS, MISSING
from slotcast.operators.dictionaries import (
    DictionaryStore,
    find_first_occurrences,
    assign_first_seen_codes,
)
from slotcast.operators.joins import repartition_for_parallelism, skew_join
from slotcast.session import map_concurrently
from slotcast.sources.bucketed_extracts import read_bucketed_metrics
from slotcast.sources.growing_tables import (
    CsvSegmentedTable,
    SegmentedTable,
    collect_distinct_names,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

TRAINING_SCHEMA = (
    "metric_line bigint, property_line bigint, extract_name string, frozen_placement_id bigint, metrics_day string, "
    "impressions bigint, site string, language string, slot_names string, container_id string, "
    "container_type string, customer_targeting string, weblab string, start_date string, container_id_label bigint, "
    "frozen_content_id bigint, creative_id bigint, guarantee_percentage double, component_name string, "
    "component_namespace string, component_display_name string, intent string, objective string"
)
TRAINING_COLUMNS = tuple(field.split()[0] for field in TRAINING_SCHEMA.split(", "))
FILE_ORDER = ("metric_line", "property_line")

NUMERIC_FEATURES = ("guarantee_percentage", "container_id_label")
PLACEMENT_CATEGORIES = (
    "component_name",
    "slot_names",
    "container_type",
    "component_namespace",
    "component_display_name",
    "customer_targeting",
    "site",
)
CATEGORICAL_FEATURES = (*PLACEMENT_CATEGORIES, "objective", "intent")

# Default values for nulls. The fill-after variant of the table leaves the page columns unfilled.
BASE_FILL_VALUES = {
    "guarantee_percentage": 0.0,
    "customer_targeting": ALL_CUSTOMERS,
    "container_id": MISSING,
    "component_name": MISSING,
    "component_namespace": MISSING,
    "component_display_name": MISSING,
    "intent": MISSING,
    "objective": MISSING,
}
PAGE_COLUMNS = ("site", "language", "slot_names", "container_type")
FILL_VALUES = BASE_FILL_VALUES | dict.fromkeys(PAGE_COLUMNS, MISSING)


def get_first_seen_store(
    workspace: Workspace, extract: str = "placement_properties"
) -> DictionaryStore:
    """Return the dictionary store that encodes values in order of first occurrence in an extract."""
    return DictionaryStore(workspace / "dictionaries" / "first_seen" / extract)


def get_first_joined_store(workspace: Workspace) -> DictionaryStore:
    """Return the dictionary store that encodes containers in order of first occurrence in the joined rows."""
    return DictionaryStore(workspace / "dictionaries" / "first_joined")


def container_dictionary(
    extracts: Extracts, workspace: Workspace | None = None
) -> DataFrame:
    """Assign container labels in order of first property line. A workspace keeps them stable across runs."""
    containers_df = extracts.read(
        "placement_properties", "property_line", "container_id"
    )
    if workspace:
        return get_first_seen_store(workspace).extend(
            containers_df, "container_id", ["property_line"]
        )
    return assign_first_seen_codes(
        find_first_occurrences(containers_df, ["container_id"], ["property_line"]),
        ["property_line"],
    )


def placement_profiles(
    extracts: Extracts,
    dictionary: DataFrame | None = None,
    fills: Mapping[str, str | float] = FILL_VALUES,
) -> DataFrame:
    """Return one row per property line with a matching placement, content and creative, with nulls filled.

    If a container ``dictionary`` is given, also add ``container_id_label``.
    """
    properties_df = extracts.read(
        "placement_properties",
        *(
            "property_line",
            "frozen_placement_id",
            "container_id",
            "customer_targeting",
            "weblab",
            "start_date",
        ),
        *PAGE_COLUMNS,
    )
    placements_df = extracts.read(
        "placement_metadata",
        "frozen_placement_id",
        "frozen_content_id",
        "creative_id",
        "guarantee_percentage",
    )
    contents_df = extracts.read(
        "content_metadata",
        "frozen_content_id",
        "component_name",
        "component_namespace",
        "component_display_name",
    )
    enriched_df = placements_df
    property_lines_df = properties_df
    for lookup_df, join_key in (
        (contents_df, "frozen_content_id"),
        (extracts.read("creative_metadata"), "creative_id"),
    ):
        enriched_df = skew_join(
            enriched_df,
            lookup_df,
            join_key,
            spread_by="frozen_placement_id",
            keys_from=placements_df,
        )
    if dictionary is not None:
        property_lines_df = _with_container_labels(
            properties_df.fillna({"container_id": MISSING}), dictionary
        )
    profiles = skew_join(
        property_lines_df,
        enriched_df,
        "frozen_placement_id",
        spread_by="property_line",
        keys_from=properties_df,
    )
    return profiles.fillna(dict(fills))


def build_labelled_profiles(
    extracts: Extracts, workspace: Workspace | None = None
) -> DataFrame:
    """Build the placement profiles with their container labels."""
    return placement_profiles(extracts, container_dictionary(extracts, workspace))


def join_profiles(metrics_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join metrics to profiles on placement ID, giving one row per metric line and matching profile."""
    repartitioned_df = repartition_for_parallelism(metrics_df, "metric_line")
    return skew_join(
        repartitioned_df,
        profiles,
        "frozen_placement_id",
        spread_by="metric_line",
        keys_from=metrics_df,
    )


def join_metrics(
    extracts: Extracts, profiles: DataFrame, workspace: Workspace | None
) -> DataFrame:
    """Join all daily metrics to the profiles, using the workspace's bucketed copy of the metrics if it exists."""
    if bucketed_metrics := read_bucketed_metrics(
        extracts, workspace, "placement_metrics"
    ):
        return bucketed_metrics.join(profiles, spread_by="metric_line")
    return join_profiles(extracts.read("placement_metrics"), profiles)


def with_line_counts(profiles: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Add each profile's count of matching metric rows as ``lines``, dropping profiles without metrics.

    Weighting by this count gives profile column statistics for the joined table without running the full join.
    """
    counts_df = metrics_df.groupBy("frozen_placement_id").agg(
        F.expr("count(*) AS lines")
    )
    return profiles.join(counts_df, "frozen_placement_id")


def get_training_rows(
    extracts: Extracts, workspace: Workspace | None = None
) -> DataFrame:
    """Read the training table from the workspace if it exists, otherwise return a lazy plan that computes it."""
    if workspace and (table := workspace.output("training_set")).current():
        return table.read()
    return _build_joined_rows(extracts, workspace)


def count_training_rows(extracts: Extracts, workspace: Workspace) -> int:
    """Count the rows of the training table without joining the individual metric lines."""
    if (table := workspace.output("training_set")).current():
        return table.read().count()
    profiles = with_line_counts(
        placement_profiles(extracts), extracts.read("placement_metrics")
    )
    return profiles.selectExpr("coalesce(sum(lines), 0)").first()[0]


def get_profiles_for_new_table(
    extracts: Extracts, workspace: Workspace, table_name: str = "training_set"
) -> DataFrame | None:
    """Materialize the profiles for a new table. Return None if its directory exists, since it may hold older profiles."""
    return (
        None
        if (workspace / table_name).exists()
        else materialize(build_labelled_profiles(extracts, workspace))
    )


def get_or_build_training_table(
    extracts: Extracts, workspace: Workspace, profiles: DataFrame | None = None
) -> DataFrame:
    """Read the training table, first writing it if missing, from the labelled ``profiles`` if given."""
    table = workspace.output("training_set")
    return (
        table.read()
        if table.current()
        else table.write(_build_joined_rows(extracts, workspace, profiles))
    )


def get_or_build_fill_after_profiles(
    extracts: Extracts, workspace: Workspace
) -> DataFrame:
    """Read the profiles for :func:`get_or_build_fill_after_table`, first writing them if missing."""
    table = workspace.output("profiles_fill_after")
    if table.current():
        return table.read()
    metrics_by_placement = extracts.read("placement_metrics").groupBy(
        "frozen_placement_id"
    )
    first_lines_df = metrics_by_placement.agg(F.expr("min(metric_line) AS first_line"))
    profiles = materialize(
        placement_profiles(extracts, fills=BASE_FILL_VALUES).join(
            first_lines_df, "frozen_placement_id"
        )
    )
    dictionary = get_first_joined_store(workspace).extend(
        profiles, "container_id", ["first_line", "property_line"]
    )
    return table.write(_with_container_labels(profiles, dictionary))


def get_or_build_fill_after_table(
    extracts: Extracts, workspace: Workspace
) -> DataFrame:
    """Read the fill-after variant of the training table, first writing it if missing."""
    table = workspace.output("training_set_fill_after")
    if table.current():
        return table.read()
    joined_df = join_metrics(
        extracts, get_or_build_fill_after_profiles(extracts, workspace), workspace
    )
    return table.write(joined_df.selectExpr(*TRAINING_COLUMNS))


def resolve_extract_names(
    extracts: Extracts, requested_names: Sequence[str] = ()
) -> list[str]:
    """The ``listed`` metric extracts, or all, in order. One that was not delivered is an error."""
    available_names = collect_distinct_names(
        extracts.read("placement_metrics", "extract_name"), "extract_name"
    )
    if missing_names := sorted(set(requested_names) - set(available_names)):
        raise ValueError(f"there is no metric extract named {', '.join(missing_names)}")
    return sorted(set(requested_names)) or available_names


def build_multi_extract_table(
    extracts: Extracts,
    workspace: Workspace,
    extract_names: Sequence[str],
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the training rows for the given metric extracts, appending any not yet stored using a single join."""
    table = SegmentedTable(workspace / "multi_extract_training_set", TRAINING_SCHEMA)
    if not all(map(table.has, extract_names)):
        table.append_each(
            _build_joined_rows(extracts, workspace, profiles),
            "extract_name",
            extract_names,
        )
    return table.read(extract_names)


def build_sliced_training_table(
    extracts: Extracts, workspace: Workspace, slices: int
) -> DataFrame:
    """Write the training table in ranges of metric lines, so that a restart recomputes only unfinished ranges."""
    output = workspace.output("sliced_training_set")
    if not output.current():
        metrics_df = extracts.read("placement_metrics")
        min_line, max_line = metrics_df.selectExpr(
            "coalesce(min(metric_line), 0)", "coalesce(max(metric_line), 0)"
        ).first()
        boundaries = sorted(
            {
                min_line + (max_line + 1 - min_line) * i // slices
                for i in range(slices + 1)
            }
        )
        predicates = [
            f"metric_line BETWEEN {start} AND {end - 1}"
            for start, end in pairwise(boundaries)
        ]
        profiles = materialize(build_labelled_profiles(extracts, workspace))
        with output.new_version(resume=predicates) as version:
            table = SegmentedTable(version, TRAINING_SCHEMA)

            def write_range(predicate: str) -> None:
                table.append(
                    predicate,
                    join_profiles(metrics_df.where(predicate), profiles).selectExpr(
                        *TRAINING_COLUMNS
                    ),
                )

            map_concurrently(
                extracts.spark,
                write_range,
                [predicate for predicate in predicates if not table.has(predicate)],
            )
    return SegmentedTable(output.require(), TRAINING_SCHEMA).read()


def build_training_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join daily impressions to the four dimension extracts, fill nulls, label-encode containers and write the table."""
    return get_or_build_training_table(
        Extracts(spark, data_dir), Workspace(spark, work_dir)
    )


def build_training_set_fill_after(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training table with page columns unfilled, label-encoding only the containers present after the join.

    Labels are assigned in order of first occurrence in the joined rows, so they are contiguous.
    """
    return get_or_build_fill_after_table(
        Extracts(spark, data_dir), Workspace(spark, work_dir)
    )


def build_multi_extract_training_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    metric_extracts: Sequence[str] = (),
) -> DataFrame:
    """Combine the given metric extracts (all by default) into one training table and return per-extract statistics."""
    extracts = Extracts(spark, data_dir)
    metrics_df = extracts.read("placement_metrics", "extract_name")
    extract_names = resolve_extract_names(extracts, metric_extracts)
    output_stats_df = (
        build_multi_extract_table(extracts, Workspace(spark, work_dir), extract_names)
        .groupBy("extract_name")
        .agg(
            F.expr("count(*) AS written_rows"),
            F.expr("count(DISTINCT frozen_placement_id) AS placements"),
            F.expr("sum(impressions) AS impressions"),
            F.expr("max(container_id_label) AS max_label"),
        )
    )
    input_counts_df = metrics_df.groupBy("extract_name").agg(
        F.expr("count(*) AS metric_rows")
    )
    extract_names_df = create_literal_df(
        spark, ({"extract_name": name} for name in extract_names), "extract_name string"
    )
    summary_df = extract_names_df.join(input_counts_df, "extract_name", "left").join(
        output_stats_df, "extract_name", "left"
    )
    return summary_df.fillna(
        0, ["metric_rows", "written_rows", "placements", "impressions"]
    )


def append_training_file(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    compression: str = "gzip",
) -> DataFrame:
    """Export the training set as CSV with headers, one segment per metric extract, and read it back.

    A new run replaces the directory; a restart writes only the segments missing from the interrupted run.
    Every row repeats its placement's string columns, so the files are compressed unless ``compression`` is 'none'.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    training_df = get_training_rows(extracts, workspace)
    extract_names = resolve_extract_names(extracts)
    with workspace.output("training_file").new_version(resume=extract_names) as version:
        csv_table = CsvSegmentedTable(version, training_df.schema, compression)
        csv_table.append_each(training_df, "extract_name", extract_names)
    return csv_table.read(extract_names)


def preview_training_rows(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the first ``count`` rows of the training set in file order."""
    head_df = (
        get_training_rows(Extracts(spark, data_dir)).orderBy(*FILE_ORDER).limit(count)
    )
    indexed_df = head_df.selectExpr("posexplode(sort_array(collect_list(struct(*))))")
    return indexed_df.selectExpr("pos + 1 AS row_no", "col.*")


def _build_joined_rows(
    extracts: Extracts, workspace: Workspace | None, profiles: DataFrame | None = None
) -> DataFrame:
    joined_df = join_metrics(
        extracts, profiles or build_labelled_profiles(extracts, workspace), workspace
    )
    return joined_df.selectExpr(*TRAINING_COLUMNS)


def _with_container_labels(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    labels_df = dictionary.selectExpr(
        "category AS container_id", "code AS container_id_label"
    )
    return skew_join(rows, labels_df, "container_id", "left", spread_by="property_line")
