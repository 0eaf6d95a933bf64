"""Permutation feature importance for a saved classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import create_literal_df, quoted
from slotcast.operators.joins import skew_join
from slotcast.operators.splits import (
    DEFAULT_SEED,
    with_random_row_numbers,
    with_file_order_numbers,
)
from slotcast.plans.chunked_training import ChunkedRows
from slotcast.plans.configuration import JobConfig
from slotcast.plans.population_models import full_model
from slotcast.plans.training_set import FILE_ORDER, get_or_build_training_table
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

_SCHEMA = "column_name string, n bigint, base_accuracy double, shuffled_accuracy double, importance double, rank_no int"
_BASELINE_INDEX = -1


def rank_feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
    config_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank a saved classifier's features by the drop in validation accuracy when each is permuted.

    ``config_path`` is the configuration the given model was trained with; it defines the label and the validation
    chunks. All features use the same permutation of the validation rows, which depends only on ``seed``.
    """
    config = JobConfig.read(spark, config_path, "three_populations")
    extracts = Extracts(spark, data_dir, config.files)
    workspace = Workspace(spark, work_dir)
    model = full_model(extracts, workspace, model_dir)
    features = model.encoder.features
    training_table = get_or_build_training_table(extracts, workspace)
    pairs_df = _with_permuted_features(
        ChunkedRows.of(
            training_table,
            features,
            config.label(),
            config.chunk_size,
            config.split,
            True,
        ),
        seed,
    )

    quoted_names = [quoted(name) for name in features.columns]
    trials_df = pairs_df.withColumn(
        "shuffled",
        F.expr(f"explode(sequence({_BASELINE_INDEX}, {len(quoted_names) - 1}))"),
    )
    feature_exprs = (
        f"IF(shuffled = {index}, donor.{name}, own.{name}) AS {name}"
        for index, name in enumerate(quoted_names)
    )
    scored_df = model.predict(
        trials_df.selectExpr("shuffled", "label", "n", *feature_exprs)
    )
    totals = (
        scored_df.groupBy("shuffled")
        .agg(F.expr("sum(n)"), F.expr("sum(IF(label = prediction, n, 0))"))
        .collect()
    )
    row_count = totals[0][1] if totals else 0
    correct_counts = {index: count for index, _, count in totals}

    ranked_features = sorted(
        enumerate(features.columns),
        key=lambda feature: (correct_counts.get(feature[0], 0), feature[1]),
    )
    rows = []
    for rank, (index, name) in enumerate(ranked_features, start=1):
        rows.append({"column_name": name, "n": row_count, "rank_no": rank})
        if row_count:
            base_accuracy = correct_counts[_BASELINE_INDEX] / row_count
            shuffled_accuracy = correct_counts[index] / row_count
            rows[-1] |= {
                "base_accuracy": base_accuracy,
                "shuffled_accuracy": shuffled_accuracy,
                "importance": base_accuracy - shuffled_accuracy,
            }
    return create_literal_df(spark, rows, _SCHEMA)


def _with_permuted_features(rows: ChunkedRows, seed: int) -> DataFrame:
    """Return validation row counts (``n``) by ``label``, original features (``own``) and permuted features (``donor``).

    The kth row in file order is paired with the kth row in random order.
    """
    case_key = F.struct(*rows.key).alias("case_key")
    cases_df = rows.cases.select(
        case_key, F.struct(*rows.features.columns).alias("features")
    )
    validation_df = rows.lines.where("role = 'validate'").select(
        *FILE_ORDER, "label", case_key
    )
    matched_df = materialize(
        skew_join(
            validation_df,
            cases_df.select("case_key"),
            "case_key",
            spread_by="metric_line",
        )
    )
    permuted_df = with_random_row_numbers(matched_df, FILE_ORDER, seed).selectExpr(
        "row_no", "case_key AS donor_key"
    )
    joined_df = with_file_order_numbers(matched_df, FILE_ORDER).join(
        permuted_df, "row_no"
    )
    pair_counts_df = materialize(
        joined_df.groupBy("case_key", "donor_key", "label").agg(F.expr("count(*) AS n"))
    )
    original_features_df = skew_join(
        pair_counts_df,
        cases_df.toDF("case_key", "own"),
        "case_key",
        spread_by="donor_key",
    )
    return skew_join(
        original_features_df,
        cases_df.toDF("donor_key", "donor"),
        "donor_key",
        spread_by="case_key",
        keys_from=pair_counts_df,
    )
