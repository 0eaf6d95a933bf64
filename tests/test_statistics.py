import random
import statistics

import numpy as np
import pytest

from slotcast.operators.cleaning import Scaler, fill_with_zero, impute
from slotcast.operators.statistics import compute_medians, compute_modes
from slotcast.plans.profiling import (
    approx_distinct_counts,
    approx_impression_quantiles,
    explore_training_set,
)
from slotcast.plans.training_set import build_training_set
from slotcast.sources.files import Location
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    read_saved_report,
    run_reference_statement,
    values,
)


def make_df_with_nulls(spark):
    df = make_df(
        spark, key=range(5), number=[1, 2, 3, 4, None], text=["b", "b", "a", "a", None]
    )
    return df.selectExpr("*", "bigint(NULL) AS no_number", "string(NULL) AS no_text")


def test_medians_are_exact(either_spark):
    rng = random.Random(2)
    columns = {
        f"c{size}": [rng.choice([0.0, rng.uniform(-9, 9)]) for _ in range(size)]
        for size in (1, 2, 7, 200)
    }
    df = make_df(
        either_spark,
        **{
            name: column + [None] * (200 - len(column))
            for name, column in columns.items()
        },
    )
    expected = [
        (name, len(column), statistics.median(column), max(column))
        for name, column in columns.items()
    ]
    assert values(compute_medians(df, list(columns))) == sorted(expected)


def test_mode_breaks_ties_lexicographically(spark):
    assert values(compute_modes(make_df_with_nulls(spark), ["text", "no_text"])) == [
        ("no_text", None, 0, 0),
        ("text", "a", 2, 2),
    ]


@pytest.mark.parametrize(
    ("text_fill", "filled"),
    [(None, (2.5, "a", None, None)), ("?", (2.5, "?", None, "?"))],
)
def test_impute_fills_nulls_with_median_mode_or_constant(spark, text_fill, filled):
    assert values(impute(make_df_with_nulls(spark), ["key"], text_fill))[-1] == (
        4,
        *filled,
    )


def test_fill_with_zero_includes_string_columns(spark):
    assert values(fill_with_zero(make_df_with_nulls(spark)))[-1] == (4, 0, "0", 0, "0")


def test_scaler_standardizes_imputed_columns(spark, tmp_path):
    df = make_df_with_nulls(spark).selectExpr(
        "*", "0.1D AS constant", "1e9 + key AS far"
    )
    columns = ["number", "no_number", "constant", "far"]
    Scaler.fit(df, columns).save(Location(spark, str(tmp_path)))
    scaler = Scaler.load(Location(spark, str(tmp_path)))
    number, all_null, constant, large_offset = np.array(
        df.orderBy("key").select(*map(scaler.scaled, columns)).collect()
    ).T
    imputed = np.array([1, 2, 3, 4, 2.5])
    np.testing.assert_allclose(
        number, (imputed - imputed.mean()) / imputed.std(), atol=1e-12
    )
    np.testing.assert_allclose(
        large_offset, (np.arange(5) - 2) / np.sqrt(2), atol=1e-12
    )
    assert not all_null.any() and not constant.any()


def test_explore_training_set_profiles_saved_table(spark, odd_data, work_dir):
    training_df = build_training_set(spark, odd_data, work_dir)
    overview_df = explore_training_set(
        spark, odd_data, work_dir, table_dir=f"{work_dir}/training_set"
    )
    assert_same_rows(
        overview_df, run_reference_statement("training_set_overview", odd_data)
    )
    assert read_saved_report(work_dir, "reports/training_set_columns")["types"] == dict(
        training_df.dtypes
    )


parametrize_datasets = pytest.mark.parametrize("odd", [True, False])


@parametrize_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, odd_data, data_dir, odd):
    data_dir = odd_data if odd else data_dir
    reference_rows = run_reference_statement("distinct_counts", data_dir).to_pylist()
    exact_counts = {
        (row["column_name"], row["extract_name"]): row["distinct_values"]
        for row in reference_rows
    }
    estimates = {
        row[:2]: row.estimate
        for row in approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@parametrize_datasets
def test_approx_quantiles_are_within_rank_error_bound(spark, odd_data, data_dir, odd):
    data_dir = odd_data if odd else data_dir
    pdf = query(
        "SELECT site, impressions FROM {interval_dataset} WHERE impressions IS NOT NULL",
        data_dir,
    ).to_pandas()
    impressions_by_site = {
        site: np.sort(group.impressions) for site, group in pdf.groupby("site")
    }
    estimates = values(approx_impression_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (site, pct)
        for site in sorted(impressions_by_site)
        for pct in (25, 50, 75, 90, 99)
    ]
    for site, pct, n, estimate in estimates:
        ranks = np.flatnonzero(impressions_by_site[site] == estimate) + 1
        assert n == len(impressions_by_site[site])
        assert np.abs(ranks - n * pct / 100).min() <= n / 1000 + 1
