"""Label encoding and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import complex_literal, quoted
from slotcast.operators.dictionaries import (
    ENTRY_SCHEMA,
    UNKNOWN_CODE,
    assign_sorted_codes,
)
from slotcast.operators.joins import skew_join
from slotcast.operators.statistics import unpivot_columns
from slotcast.sources.files import Location
from slotcast.sources.workspace import materialize

# Dictionaries within both limits are inlined in the query plan as map literals. Larger ones are joined.
MAX_INLINE_ENTRIES = 256
MAX_INLINE_TEXT_LENGTH = 4_096


@dataclass(frozen=True)
class Vocabulary:
    """Encoding dictionaries for a set of columns, with contiguous 0-based codes.

    ``sizes`` holds each column's cardinality, ``short`` holds the dictionaries that are small enough to
    inline, and ``long`` is a lookup table of the rest.
    """

    sizes: Mapping[str, int]
    short: Mapping[str, Mapping[str, int]]
    long: DataFrame | None = None

    @classmethod
    def of(cls, entries_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from dictionary entries. A column with no entries gets an empty dictionary."""
        entries_df = entries_df.where("category IS NOT NULL")
        inline_condition = f"code < {MAX_INLINE_ENTRIES} AND length(category) <= {MAX_INLINE_TEXT_LENGTH}"
        summary_df = (
            entries_df.where(entries_df.column_name.isin(*columns))
            .groupBy("column_name")
            .agg(
                F.expr("count(*) AS size"),
                F.expr(
                    f"collect_list((category, code)) FILTER (WHERE {inline_condition}) AS inline"
                ),
            )
        )
        summaries = {row.column_name: row for row in summary_df.collect()}
        sizes = {
            column: summaries[column].size if column in summaries else 0
            for column in columns
        }
        inline_candidates = {
            column: (
                dict(sorted(summaries[column].inline)) if column in summaries else {}
            )
            for column in columns
        }
        inline_dicts = {
            column: codes
            for column, codes in inline_candidates.items()
            if len(codes) == sizes[column]
        }
        lookup_cols = [column for column in columns if column not in inline_dicts]
        return cls(
            sizes,
            inline_dicts,
            (
                entries_df.where(entries_df.column_name.isin(lookup_cols))
                if lookup_cols
                else None
            ),
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign 0-based codes to the distinct non-null values of each column, in code-point order."""
        return (
            cls.of_values(unpivot_columns(df, columns), columns)
            if columns
            else cls({}, {})
        )

    @classmethod
    def of_values(cls, values_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Like :meth:`fit`, for input already unpivoted to ``column_name`` and ``category``."""
        return cls.of(materialize(assign_sorted_codes(values_df)), columns)

    def decode(
        self, codes_by_column: Mapping[str, Sequence[int]]
    ) -> list[tuple[str, int, str]]:
        """Return (column, code, value) tuples for a small number of codes per column."""
        decoded, predicates = [], []
        for column, codes in codes_by_column.items():
            if column in self.short:
                decoded += [
                    (column, code, value)
                    for value, code in self.short[column].items()
                    if code in codes
                ]
            elif codes:
                predicates.append(
                    f"column_name = {column!r} AND code IN ({', '.join(map(str, codes))})"
                )
        if predicates:
            decoded += (
                self.long.where(" OR ".join(predicates))
                .select("column_name", "code", "category")
                .collect()
            )
        return decoded

    def codes_of(self, column: str, values: Sequence[str]) -> dict[str, int]:
        """Look up the codes of a small number of values, which must exist in the column's dictionary."""
        if column in self.short or not values:
            return {value: self.short[column][value] for value in values}
        matched_df = self.long.where(
            (self.long.column_name == column) & self.long.category.isin(list(values))
        )
        return dict(matched_df.select("category", "code").collect())

    def encode(
        self,
        df: DataFrame,
        column_mapping: Mapping[str, str],
        spread_by: str | None = None,
    ) -> DataFrame:
        """Label-encode each input column into its mapped output column. Null and unseen values map to -1."""
        code_exprs, temp_cols = {}, []
        for column, output_col in column_mapping.items():
            if column in self.short:
                code = F.try_element_at(
                    complex_literal(self.short[column], "map<string,bigint>"),
                    F.expr(_cast_to_string_sql(column)),
                )
            else:
                join_key = f"_value{len(temp_cols)}"
                code = f"_found{len(temp_cols)}"
                lookup_df = self.long.where(self.long.column_name == column)
                lookup_df = lookup_df.selectExpr(
                    f"category AS {join_key}", f"code AS {code}"
                )
                df = skew_join(
                    df.withColumn(join_key, F.expr(_cast_to_string_sql(column))),
                    lookup_df,
                    join_key,
                    "left",
                    spread_by,
                )
                temp_cols += [join_key, code]
            code_exprs[output_col] = F.coalesce(code, F.lit(UNKNOWN_CODE))
        return df.withColumns(code_exprs).drop(*temp_cols)

    def with_indicators(
        self,
        df: DataFrame,
        columns: Sequence[str],
        first_position: int = 0,
        strict: bool = False,
        spread_by: str | None = None,
    ) -> DataFrame:
        """One-hot encode ``columns``, adding ``ones`` (the sorted active indices) and ``width`` (the vector size).

        Each column occupies a block with one index per known value. An unseen value sets no index,
        or fails the job if ``strict`` is set.
        """
        code_cols = {column: f"_code{i}" for i, column in enumerate(columns)}
        *offsets, width = accumulate(
            (self.sizes[column] for column in columns), initial=first_position
        )
        index_exprs = []
        for (column, code_col), offset in zip(code_cols.items(), offsets):
            error_sql = f"raise_error(format_string('unseen value \"%s\" in column %s', {quoted(column)}, {column!r}))"
            index_exprs.append(
                f"int(IF({code_col} >= 0, {offset} + {code_col}, {error_sql if strict else 'NULL'}))"
            )
        active_indices = F.expr(
            f"array_compact(CAST(array({', '.join(index_exprs)}) AS array<int>))"
        )
        encoded_df = self.encode(df, code_cols, spread_by).withColumns(
            {"ones": active_indices, "width": F.lit(width)}
        )
        return encoded_df.drop(*code_cols.values())

    def save(self, location: Location) -> None:
        (location / "vocabulary.json").write_json(
            {"sizes": self.sizes, "short": self.short}
        )
        if self.long is not None:
            self.long.write.parquet((location / "vocabulary").path)

    @classmethod
    def load(cls, location: Location) -> "Vocabulary":
        vocabulary = cls(**(location / "vocabulary.json").read_json())
        if len(vocabulary.short) == len(vocabulary.sizes):
            return vocabulary
        return replace(
            vocabulary,
            long=location.spark.read.schema(ENTRY_SCHEMA).parquet(
                (location / "vocabulary").path
            ),
        )


def scale_by_chunk_maximum(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Divide each input column by its per-chunk maximum and write the result to its mapped output column.

    A maximum of 0 yields null. ``df`` is read twice, so it should be materialized.
    """
    max_cols = {column: f"_greatest{i}" for i, column in enumerate(column_mapping)}
    maxima_df = df.groupBy("chunk_no").agg(
        *(
            F.expr(f"max({quoted(name)}) AS {max_col}")
            for name, max_col in max_cols.items()
        )
    )
    scaled_exprs = {
        output_col: F.expr(f"try_divide({quoted(name)}, {max_cols[name]})")
        for name, output_col in column_mapping.items()
    }
    return (
        skew_join(df, materialize(maxima_df), "chunk_no")
        .withColumns(scaled_exprs)
        .drop(*max_cols.values())
    )


def _cast_to_string_sql(column: str) -> str:
    return f"string({quoted(column)})"
