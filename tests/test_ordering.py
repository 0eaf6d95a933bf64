import inspect
import math
import random
from itertools import accumulate

import pytest

from slotcast.operators.ordering import with_row_numbers, with_running_totals
from slotcast.operators.splits import (
    chunk_role,
    with_file_order_numbers,
    random_split,
    with_chunk_numbers,
    with_chunk_roles,
)
from slotcast.plans.chunks import number_chunks, split_random
from tests.support import assert_same_rows, make_df, query, get_sample_data_dir, values


def test_row_numbering_handles_full_bigint_range(either_spark):
    rng = random.Random(3)
    lines = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(5)
    ]
    lines += [-(2**63), 2**63 - 1, 0, 0, 0]
    numbered_df = with_file_order_numbers(
        make_df(either_spark, line=lines), ["line"]
    ).select("row_no", "line", "row_count")
    assert values(numbered_df) == [
        (row_no, line, len(lines)) for row_no, line in enumerate(sorted(lines), start=1)
    ]


def test_running_totals_restart_in_each_group(either_spark):
    rng = random.Random(4)
    rows = sorted(
        (rng.choice("aaab"), f"name {number}", rng.randrange(-5, 50))
        for number in range(300)
    )
    groups, names, amounts = zip(*rng.sample(rows, len(rows)))
    shuffled_df = make_df(either_spark, kind=groups, name=names, n=amounts)
    totals_df = with_running_totals(shuffled_df, ["name"], {"so_far": "n"}, ["kind"])
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert (
        values(totals_df.select("kind", "name", "n", "so_far", "so_far_total"))
        == expected
    )


def test_strings_are_numbered_in_code_point_order(either_spark):
    strings = ["\U0001f381", "Ａ", "a", "", "B", "é"]
    numbered_df = with_row_numbers(make_df(either_spark, text=strings), ["text"])
    assert values(numbered_df.select("row_no", "text")) == list(
        enumerate(sorted(strings), start=1)
    )


@pytest.mark.parametrize(
    ("strategy", "rows", "roles"),
    [
        ("mod10", 45, "tttttttttv" * 2 + "ttt"),
        ("continuous", 7, "tttv"),
        ("continuous", 8, "tttu"),
        ("continuous", 1, "v"),
        ("prefix75", 8, "tttv"),
        ("prefix75", 7, "ttvv"),
    ],
)
def test_split_strategy_assigns_roles_to_two_row_chunks(spark, strategy, rows, roles):
    chunks_df = (
        with_chunk_roles(spark.range(rows), ["id"], 2, strategy)
        .select("chunk_no", "role")
        .distinct()
    )
    assert "".join(role[0] for _, role in values(chunks_df)) == roles


def test_default_chunk_size_is_250k_rows(spark):
    assert values(
        with_chunk_numbers(spark.range(250_001), ["id"]).groupBy("chunk_no").count()
    ) == [(1, 250_000), (2, 1)]
    assert inspect.signature(number_chunks).parameters["chunk_size"].default == 250_000


def test_invalid_chunk_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown split strategy 'mod11'"):
        chunk_role("mod11", 10)
    with pytest.raises(ValueError, match="must be positive"):
        with_chunk_numbers(spark.range(1), ["id"], 0)


@pytest.mark.parametrize("count", [1, 5, 6, 1_003])
def test_random_split_holds_out_exactly_20_percent_rounded_up(spark, count):
    assert random_split(spark.range(count), ["id"]).where(
        "split = 'test'"
    ).count() == math.ceil(count / 5)


def test_random_split_depends_only_on_seed(spark, large_spark):
    baseline = values(random_split(spark.range(500), ["id"]))
    assert baseline == values(random_split(large_spark.range(499, -1, -1, 7), ["id"]))
    assert baseline != values(random_split(spark.range(500), ["id"], seed=124))


def test_control_rows_are_split_uniformly_across_subgroups(spark):
    data_dir = get_sample_data_dir("sf0.01")
    split_table = split_random(spark, data_dir).toArrow()
    expected = query(
        "SELECT metric_line, property_line, impressions FROM {control_rows}", data_dir
    )
    assert_same_rows(split_table.drop_columns("split"), expected)
    pdf = split_table.to_pandas()
    is_test = pdf.split == "test"
    assert is_test.sum() == math.ceil(len(pdf) / 5)
    for group_key in (
        pdf.metric_line.rank() // 2_500,
        pdf.metric_line % 5,
        pdf.property_line,
        pdf.impressions < 10,
    ):
        test_fractions = (
            is_test.groupby(group_key)
            .agg(["mean", "size"])
            .query("size >= 2000")["mean"]
        )
        assert len(test_fractions) and test_fractions.between(0.15, 0.25).all()
