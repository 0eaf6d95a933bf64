"""Build, extend and validate the saved category dictionaries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import create_literal_df
from slotcast.operators.dictionaries import (
    DictionaryStore,
    find_first_occurrences,
    assign_first_seen_codes,
    assign_sorted_codes,
)
from slotcast.operators.encoding import Vocabulary
from slotcast.operators.statistics import unpivot_columns, value_counts
from slotcast.plans.hourly import build_wide_profiles
from slotcast.plans.training_set import get_first_seen_store, with_line_counts
from slotcast.sources.csv_files import read_csv_text, cast_columns
from slotcast.sources.files import Location
from slotcast.sources.growing_tables import collect_distinct_names
from slotcast.sources.tables import KEY_COLUMNS, Extracts
from slotcast.sources.workspace import Workspace

FIRST_SEEN_COLUMNS = (
    "container_id",
    "container_type",
    "slot_names",
    "merchant_id",
    "site",
)
LISTED_COLUMNS = (
    *("container_id", "container_type", "site", "language_code"),
    *("slot_names", "component_name", "component_namespace", "merchant_id"),
)


def get_sorted_dictionary_store(workspace: Workspace) -> DictionaryStore:
    """Return the store of dictionaries that encode each column's known values in sorted order."""
    return DictionaryStore(workspace / "dictionaries" / "sorted")


def read_known_values(extracts: Extracts, columns: Sequence[str] = ()) -> DataFrame:
    """Read the known-value lists covering ``columns`` (all by default) as ``column_name`` and ``category``."""
    value_dfs = []
    if list(columns) != ["container_id"]:
        value_dfs.append(extracts.read("category_values"))
    if not columns or "container_id" in columns:
        value_dfs.append(
            unpivot_columns(extracts.read("known_containers"), ["container_id"])
        )
    return reduce(DataFrame.unionByName, value_dfs)


def load_or_build_vocabulary(
    extracts: Extracts,
    workspace: Workspace,
    columns: Sequence[str],
    dictionary_dir: str | None = None,
) -> Vocabulary:
    """Return a vocabulary backed by the sorted dictionaries for ``columns``.

    If ``dictionary_dir`` is given, the dictionaries must already exist there. Otherwise they are
    loaded from the workspace, and built from the known-value lists on first use.
    """
    if dictionary_dir:
        store = DictionaryStore(Location(extracts.spark, dictionary_dir))
    else:
        store = get_sorted_dictionary_store(workspace)
        if store.lacking(columns):
            store.save(
                assign_sorted_codes(read_known_values(extracts, columns)), columns
            )
    return Vocabulary.of(store.load(columns), columns)


def build_first_seen_dictionaries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    extract: str = "placement_properties",
    columns: Sequence[str] = FIRST_SEEN_COLUMNS,
) -> DataFrame:
    """Save one dictionary per column, assigning codes from 1 in order of first occurrence.

    Rows are ordered by the extract's line number, or by its ID if it has no line number.
    """
    if extract not in KEY_COLUMNS:
        raise ValueError(f"the rows of {extract!r} have no order")
    store = get_first_seen_store(Workspace(spark, work_dir), extract)
    if missing_columns := store.lacking(columns):
        order_column = KEY_COLUMNS[extract][0]
        df = Extracts(spark, data_dir).read(extract, order_column, *missing_columns)
        store.save(
            assign_first_seen_codes(
                find_first_occurrences(df, missing_columns, [order_column]),
                [order_column],
            ),
            missing_columns,
        )
    return store.load(columns)


def build_sorted_dictionaries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    list_file: str | None = None,
) -> DataFrame:
    """Save one dictionary per known-value list, with codes from 0 in sorted order and -1 for a null entry.

    ``list_file`` is a CSV file to read instead of the known-value tables; its header gives the column name.
    """
    if list_file:
        raw_df = read_csv_text(spark, list_file)
        available_columns, values_df = raw_df.columns[:1], unpivot_columns(
            cast_columns(raw_df, {raw_df.columns[0]: "string"}), raw_df.columns[:1]
        )
    else:
        values_df = read_known_values(Extracts(spark, data_dir), columns)
        available_columns = collect_distinct_names(values_df, "column_name")
    if missing_columns := [
        column for column in columns if column not in available_columns
    ]:
        raise ValueError(
            f"there is no list for column {', '.join(missing_columns)}, only for {', '.join(available_columns)}"
        )
    store = get_sorted_dictionary_store(Workspace(spark, work_dir))
    store.save(assign_sorted_codes(values_df), columns or available_columns)
    return store.load(columns or available_columns)


def extend_container_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new containers to the saved dictionary with the next available codes, preserving existing codes."""
    extracts = Extracts(spark, data_dir)
    store = get_sorted_dictionary_store(Workspace(spark, work_dir))
    known_df = read_known_values(extracts, ["container_id"])
    store.save(assign_sorted_codes(known_df), ["container_id"])
    properties_df = extracts.read(
        "placement_properties", "property_line", "container_id"
    )
    entries_df = store.extend(
        properties_df, "container_id", ["property_line"], first_code=0
    ).where("category IS NOT NULL")
    flagged_df = entries_df.join(
        known_df.selectExpr("category", "true AS listed").distinct(), "category", "left"
    )
    return flagged_df.selectExpr(
        "category AS container_id", "code", "listed IS NULL AS is_new"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the known-value lists are by counting out-of-vocabulary rows and values."""
    extracts = Extracts(spark, data_dir)
    profiles_df = with_line_counts(
        build_wide_profiles(extracts),
        extracts.read("hourly_metrics", "frozen_placement_id"),
    )
    known_df = read_known_values(extracts).where(
        f"category IS NOT NULL AND column_name IN {LISTED_COLUMNS}"
    )
    column_names_df = create_literal_df(
        spark, ({"column_name": name} for name in LISTED_COLUMNS), "column_name string"
    )
    counts_df = (
        value_counts(profiles_df, LISTED_COLUMNS, weight="lines")
        .join(
            known_df.distinct().selectExpr("*", "true AS listed"),
            ["column_name", "category"],
            "full",
        )
        .unionByName(column_names_df, allowMissingColumns=True)
    )
    return counts_df.groupBy("column_name").agg(
        F.expr("count(listed) AS vocabulary_size"),
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("coalesce(sum(n) FILTER (WHERE listed IS NULL), 0) AS unknown_rows"),
        F.expr("count(n) FILTER (WHERE listed IS NULL) AS unknown_values"),
        F.expr("count(listed) FILTER (WHERE n IS NULL) AS unused_values"),
    )
