import csv
import gzip
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from slotcast.models.stages import load_pipeline
from slotcast.operators.dictionaries import DictionaryStore
from slotcast.operators.encoding import (
    MAX_INLINE_ENTRIES,
    MAX_INLINE_TEXT_LENGTH,
    Vocabulary,
    scale_by_chunk_maximum,
)
from slotcast.plans.dictionaries import (
    build_first_seen_dictionaries,
    build_sorted_dictionaries,
    extend_container_dictionary,
)
from slotcast.plans.features import (
    code_by_vocabulary,
    export_feature_matrices,
    lookup_container_codes,
    onehot_by_vocabulary,
    preprocess_features,
)
from slotcast.sources.files import Location
from tests.support import (
    assert_same_rows,
    make_df,
    run_reference_statement,
    inject_failure_before_commit,
    values,
    versions,
    write_extracts,
)


def test_small_and_large_dictionaries_encode_consistently_after_reload(
    either_spark, tmp_path
):
    count = MAX_INLINE_ENTRIES + 10
    categories = [f"value {i}" for i in range(count)]
    train_df = make_df(
        either_spark,
        many=categories,
        few=["b", "a"] * (count // 2),
        wordy=["w" * (MAX_INLINE_TEXT_LENGTH + 1)] * count,
    )
    location = Location(either_spark, str(tmp_path))
    Vocabulary.fit(train_df, train_df.columns).save(location)
    vocabulary = Vocabulary.load(location)
    assert vocabulary.sizes == {"many": count, "few": 2, "wordy": 1} and list(
        vocabulary.short
    ) == ["few"]
    new_df = make_df(
        either_spark,
        many=["value 2", "new", None],
        few=["b", "new", None],
        wordy=["w", "w", None],
    )
    encoded_df = vocabulary.encode(new_df, {name: name for name in train_df.columns})
    assert values(encoded_df) == [
        (-1, -1, -1),
        (-1, -1, -1),
        (sorted(categories).index("value 2"), 1, -1),
    ]


def test_unseen_category_sets_no_indicator_or_fails_in_strict_mode(spark):
    vocabulary = Vocabulary.fit(
        make_df(spark, first=["a", "b", "c"], second=["y", "x", None]),
        ["first", "second"],
    )
    df = make_df(spark, first=["c", "zz", None], second=["x", "y", "zz"])
    encoded_df = vocabulary.with_indicators(df, df.columns, first_position=2)
    assert values(encoded_df.select("ones", "width")) == [
        ([], 7),
        ([4, 5], 7),
        ([6], 7),
    ]
    with pytest.raises(PySparkException, match='unseen value "zz" in column first'):
        vocabulary.with_indicators(df.dropna(), df.columns, strict=True).collect()


def test_codes_are_scaled_per_chunk(spark):
    df = make_df(spark, chunk_no=[1, 1, 2, 3, 3], code=[4, -1, -1, 0, -1])
    scaled_df = scale_by_chunk_maximum(df, {"code": "scaled"})
    assert values(scaled_df) == [
        (1, -1, -0.25),
        (1, 4, 1.0),
        (2, -1, 1.0),
        (3, -1, None),
        (3, 0, None),
    ]


def test_extending_dictionary_preserves_existing_codes(either_spark, tmp_path):
    store = DictionaryStore(Location(either_spark, str(tmp_path)))
    store.extend(
        make_df(either_spark, line=[2, 1, 3], page=["a", "b", "b"]), "page", ["line"]
    )
    new_df = make_df(either_spark, line=[0, 5, 4, 6], page=["a", "c", None, "missing"])
    for _ in range(2):
        extended_df = store.extend(new_df, "page", ["line"])
        assert values(extended_df.select("code", "category")) == [
            (1, "b"),
            (2, "a"),
            (3, "missing"),
            (4, "c"),
        ]
    assert len(versions(tmp_path, "piece-*")) == 2


def test_interrupted_extension_preserves_previous_dictionary(spark, odd_data, work_dir):
    inject_failure_before_commit(work_dir, "container_id", after=1)
    with pytest.raises(InterruptedError):
        extend_container_dictionary(spark, odd_data, work_dir)
    codes_df = lookup_container_codes(
        spark, odd_data, dictionary_dir=f"{work_dir}/dictionaries/sorted"
    )
    assert_same_rows(
        codes_df, run_reference_statement("hourly_container_codes", odd_data)
    )
    extended_df = extend_container_dictionary(spark, odd_data, work_dir)
    assert_same_rows(
        extended_df, run_reference_statement("extended_container_dictionary", odd_data)
    )


def test_saved_dictionary_is_not_overwritten(spark, odd_data, empty_data, work_dir):
    original_entries = values(
        build_first_seen_dictionaries(spark, odd_data, work_dir, columns=["site"])
    )
    assert (
        original_entries
        and values(build_first_seen_dictionaries(spark, empty_data, work_dir))
        == original_entries
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (lookup_container_codes, "container_id"),
        (code_by_vocabulary, "slot_names"),
        (onehot_by_vocabulary, "slot_names"),
    ],
)
def test_missing_dictionary_error_includes_column_name(
    spark, odd_data, tmp_path, job, column
):
    with pytest.raises(FileNotFoundError, match=f"no dictionary for column {column}"):
        job(spark, odd_data, dictionary_dir=str(tmp_path))


def test_list_file_must_match_requested_column(spark, tmp_path):
    data_dir = write_extracts(tmp_path)
    list_path = tmp_path / "sites.csv"
    list_path.write_text("site\nsouth\nNA\nnorth\nsouth\n")
    dictionary_df = build_sorted_dictionaries(
        spark, data_dir, columns=["site"], list_file=str(list_path)
    )
    assert values(dictionary_df) == [
        ("site", None, -1),
        ("site", "north", 0),
        ("site", "south", 1),
    ]
    with pytest.raises(ValueError, match="no list for column language"):
        build_sorted_dictionaries(
            spark, data_dir, columns=["language"], list_file=str(list_path)
        )


def test_preprocessing_pipeline_is_saved_for_reuse(spark, odd_data, work_dir):
    width = preprocess_features(spark, odd_data, work_dir).first().width
    pipeline_location = Location(
        spark, str(versions(work_dir, "encoders/linear_features")[0])
    )
    _, onehot_stage, numeric_stage = load_pipeline(pipeline_location).stages
    assert (
        len(numeric_stage.scaler.fills) + sum(onehot_stage.vocabulary.sizes.values())
        == width
    )


@pytest.mark.parametrize(
    ("compression", "unpack"), [("gzip", gzip.decompress), ("none", bytes)]
)
def test_exported_matrices_match_returned_rows(
    either_spark, odd_data, work_dir, compression, unpack
):
    exported_df = export_feature_matrices(
        either_spark, odd_data, work_dir, compression=compression
    )
    assert_same_rows(
        exported_df.drop("split"), run_reference_statement("matrix_rows", odd_data)
    )
    (version,) = versions(work_dir, "feature_matrices")
    for split in ("train", "test"):
        files = Path(version, "matrices", f"split={split}").glob("part-*")
        lines = (
            line
            for file in files
            for line in unpack(file.read_bytes()).decode().splitlines()
        )
        written_rows = [list(map(float, fields)) for fields in csv.reader(lines)]
        expected_rows = [
            [row.label, row.guarantee_percentage, row.container_id_label]
            + [position in row.ones for position in range(2, row.width)]
            for row in exported_df.where(exported_df.split == split).collect()
        ]
        assert written_rows and sorted(written_rows) == sorted(expected_rows)


def test_test_split_holds_one_fifth_of_each_chunk(
    spark, large_spark, odd_data, work_dir
):
    exported_df = export_feature_matrices(spark, odd_data, work_dir, chunk_size=700)
    assert_same_rows(
        exported_df,
        export_feature_matrices(large_spark, odd_data, work_dir, chunk_size=700),
    )
    assert len(versions(work_dir, "feature_matrices")) == 2
    chunks = exported_df.toPandas().groupby("chunk_no").split
    assert len(chunks) > 3 and all(
        (chunk == "test").sum() == math.ceil(len(chunk) / 5) for _, chunk in chunks
    )
