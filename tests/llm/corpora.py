"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Mixed CASE and İstanbul ΟΔΟΣ straße ǅ",
    "no\u00a0break\u2003spaces\u0085inside \x1c\x1f and \x00 nul",
    "e\u0301 combined, \u0301 alone, 😀 emoji 👩‍👩‍👧 and 漢字かな",
    "x" * 5_000,
    "same same " * 2_000,
    "line\nline\n\n \nline \nline\r\nline",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count rate copies digest signature start host kept findings root _salt a.b".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_random_text(seed: int | str, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no five-word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions modified."""
    return " ".join(
        f"{word}{positions[0]}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return with_conflicting_columns(spark, table)


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        Path(get_sample_data_dir(scale)) / f"{table_name}.parquet"
    ).to_pylist()


def write_corpus(
    output_dir: Path, table_name: str, extra_rows: list[dict]
) -> list[dict]:
    """Write the smallest sample of a table with ``extra_rows`` appended, and return all rows written."""
    sample = pq.read_table(
        Path(get_sample_data_dir("sf0.001")) / f"{table_name}.parquet"
    )
    table = pa.concat_tables([sample, pa.Table.from_pylist(extra_rows, sample.schema)])
    pq.write_table(table, output_dir / f"{table_name}.parquet")
    return table.to_pylist()


def write_edge_case_documents(output_dir: Path, *texts: str) -> dict[int, str | None]:
    edge_case_rows = [
        {"doc_id": 10_000 + i, "text": text}
        for i, text in enumerate([*EDGE_CASE_TEXTS, *texts])
    ]
    return {
        row["doc_id"]: row["text"]
        for row in write_corpus(output_dir, "documents", edge_case_rows)
    }


def run_reference_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql).to_arrow_table()


def by_id(rows: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    records = rows.toArrow().to_pylist()
    records_by_id = {record[rows.columns[0]]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id
