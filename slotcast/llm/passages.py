"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Compact windows over word shingles give each run of passages one MinHash signature per band.
2. Each run is joined to the earliest document with the same signature, whose id becomes the run's *family*.
   Runs with the same signature therefore always share a family, and no candidate pairs are generated.
3. Each document's runs are extracted per family, with a margin, as text *excerpts*.
4. A task verifies each excerpt against all earlier ones in its *tile*: a whole family, or a partition of a large one.
5. In a large family, shingles shared between tiles identify the passages that could still match in another tile.
   These candidates probe a growing number of the tiles that contain their rarest shingles, until they are
   matched or no tiles remain.

Offsets are in bytes until the final step, so texts can be sliced without decoding them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    rebatch_by_bytes,
    get_run_offsets,
    estimate_row_bytes,
    rebatch_by_group,
)
from slotcast.llm.compact_windows import signature_runs
from slotcast.llm.corpus import (
    filter_ids,
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_free_shuffle,
)
from slotcast.llm.passage_sources import (
    WIDENING_FACTOR,
    PassageConfig,
    ShingledBatch,
    flag_repeated_shingles,
    hash_with_group,
)
from slotcast.llm.spans import merge_spans
from slotcast.operators.joins import skew_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.workspace import drop_scratch_tables, materialize

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)
_EXCERPT_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "own": pa.binary(),
    }
)
# Each row is either a matched span (``end`` is set) or a cross-tile candidate: a text (``own``) with a mask of
# unresolved shingles (``open``) that may match in another tile.
_FINDINGS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "end", "home", "most_tiles"], pa.int64()),
        **{"own": pa.binary(), "open": pa.binary(), "keys": pa.list_(pa.int64())},
    }
)
_WORD_TAIL_PATTERN = re.compile(rb"\S*")
_CHUNK_BYTES = 2**19


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, remaining ``text``, ``n_removed_words`` and removed ``spans``.

    Spans are end-exclusive code point offsets into the original text. The document with the lowest id keeps
    a passage, so no ``min_words`` consecutive input words remain intact in two documents. Repeats within a
    single document and the whitespace around a removed span are preserved.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the greatest text. Other columns are ignored, and empty input gives empty output. Each text,
    however long, is processed by a single task, which needs about 20 times the text's size in memory.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    excerpts = _fetch_excerpts(docs, passages)
    large_families = materialize(
        excerpts.groupBy("family")
        .agg(_tile_count(passages).alias("parts"))
        .where("parts > 1")
    )
    tile_key = F.expr("xxhash64(family, pmod(xxhash64(doc_id), parts))")
    tiled_excerpts = skew_join(
        excerpts, large_families, "family", "left", spread_by="doc_id"
    ).withColumn("tile", tile_key)
    result_dfs = (
        [_verify_tiles(tiled_excerpts, passages)]
        if large_families.isEmpty()
        else _verify_across_tiles(tiled_excerpts, passages)
    )

    spans = reduce(
        DataFrame.union,
        (df.select("doc_id", "start", "end").dropna() for df in result_dfs),
    )
    spans_by_doc = materialize(
        spans.groupBy("doc_id").agg(
            F.collect_set(F.array("start", "end")).alias("cuts")
        )
    )
    drop_scratch_tables(excerpts, large_families, *result_dfs)
    cleaned_docs = (
        filter_ids(docs, spans_by_doc)
        .join(spans_by_doc, "doc_id")
        .mapInArrow(_remove_spans, from_arrow_schema(_OUTPUT_SCHEMA))
    )
    return cleaned_docs.union(
        filter_ids(docs, spans_by_doc, keep=False).selectExpr("*", "0L", "array()")
    )


def _fetch_excerpts(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    runs = materialize(
        docs.mapInArrow(
            partial(_compute_signatures, passages),
            "signature long, doc_id long, start int, end int",
        )
    )
    id_ranges = runs.groupBy("signature").agg(
        F.min("doc_id").alias("family"), F.max("doc_id").alias("last_id")
    )
    families = materialize_and_free_shuffle(
        id_ranges.where("family < last_id").drop("last_id")
    )
    grouped_runs = skew_join(runs, families, "signature", spread_by="doc_id").groupBy(
        "doc_id"
    )
    runs_by_doc = materialize_and_free_shuffle(
        grouped_runs.agg(
            F.collect_list(F.array("family", "start", "end")).alias("runs")
        )
    )
    drop_scratch_tables(runs, families)
    docs_with_runs = filter_ids(docs, runs_by_doc).join(runs_by_doc, "doc_id")
    excerpts = materialize_and_free_shuffle(
        docs_with_runs.mapInArrow(
            partial(_extract_excerpts, passages), from_arrow_schema(_EXCERPT_SCHEMA)
        )
    )
    drop_scratch_tables(runs_by_doc)
    return excerpts


def _tile_count(passages: PassageConfig) -> Column:
    return F.ceil(F.sum(F.octet_length("own")) / passages.tile_bytes)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")


def _verify_tiles(df: DataFrame, passages: PassageConfig) -> DataFrame:
    findings = _partition_by_tile(df).mapInArrow(
        partial(_verify_tile_batches, passages), from_arrow_schema(_FINDINGS_SCHEMA)
    )
    return materialize_and_free_shuffle(
        findings.withColumn("lead", F.monotonically_increasing_id())
    )


def _verify_across_tiles(
    tiled_excerpts: DataFrame, passages: PassageConfig
) -> list[DataFrame]:
    """Return DataFrames of matched spans: one for matches within tiles, then one per cross-tile probe pass."""
    split_excerpts = _partition_by_tile(tiled_excerpts.where("parts > 1"))
    shingle_index = materialize(
        split_excerpts.mapInArrow(
            partial(_index_earliest_shingles, passages),
            "key long, tile long, first_id long",
        )
    )
    key_stats = shingle_index.groupBy("key").agg(
        F.min("first_id").alias("source_id"), F.count("*").alias("tiles")
    )
    shared_keys = materialize(key_stats.where("tiles > 1"))
    shared_index = materialize_and_free_shuffle(
        skew_join(shingle_index, shared_keys, "key", spread_by="tile")
    )
    drop_scratch_tables(shingle_index, shared_keys)

    keys_by_tile = shared_index.groupBy("tile").agg(
        F.collect_list(F.struct("key", "source_id", "tiles")).alias("elsewhere")
    )
    metadata_rows = keys_by_tile.selectExpr(
        "*", "0L AS family", "0L AS doc_id", "0L AS start", "X'' AS own"
    )
    result_dfs = [
        _verify_tiles(
            tiled_excerpts.unionByName(metadata_rows, allowMissingColumns=True),
            passages,
        )
    ]
    # Derive a probe rank in [0, tiles) from the tile hash, so no task has to sort the tiles of a hot key.
    probe_rank = F.expr(
        "IF(first_id = source_id, 0, 1 + pmod(tile, 1073741824) / 1073741824 * (tiles - 1))"
    )
    candidates = result_dfs[0].where("own IS NOT NULL")
    num_probed = 0
    while not candidates.isEmpty():
        limit = max(1, num_probed * WIDENING_FACTOR)
        result_dfs.append(
            _probe_tiles(
                candidates,
                shared_index.where((probe_rank >= num_probed) & (probe_rank < limit)),
                tiled_excerpts,
                passages,
            )
        )
        resolved = result_dfs[-1].select(F.col("closes").alias("lead")).dropna()
        candidates = candidates.where(candidates.most_tiles > limit).join(
            resolved, "lead", "left_anti"
        )
        num_probed = limit
    drop_scratch_tables(shared_index)
    return result_dfs


def _probe_tiles(
    candidates: DataFrame,
    shared_index: DataFrame,
    tiled_excerpts: DataFrame,
    passages: PassageConfig,
) -> DataFrame:
    """Verify each candidate against the indexed tiles that contain one of its keys. Hot tiles are replicated."""
    candidate_keys = candidates.select(
        "lead", "doc_id", "home", F.explode("keys").alias("key")
    )
    matches = skew_join(candidate_keys, shared_index, "key", spread_by="lead").where(
        "first_id < doc_id AND tile <> home"
    )
    candidate_texts = candidates.select("lead", "doc_id", "start", "own", "open")
    probes = materialize(
        matches.select("lead", "tile").distinct().join(candidate_texts, "lead")
    )
    replica_counts = materialize(
        probes.groupBy("tile").agg(_tile_count(passages).alias("copies"))
    )
    salt = F.expr("pmod(xxhash64(lead), copies)")
    salted_probes = skew_join(
        probes, replica_counts, "tile", spread_by="lead"
    ).withColumn("copy", salt)
    replicated_sources = skew_join(
        tiled_excerpts, replica_counts, "tile", spread_by="doc_id"
    ).selectExpr(
        "tile",
        "doc_id",
        "start",
        "own",
        "X'' AS open",
        "explode(sequence(0, copies - 1)) AS copy",
    )
    combined = salted_probes.unionByName(
        replicated_sources, allowMissingColumns=True
    ).withColumn("tile", F.xxhash64("tile", "copy"))
    schema = "doc_id long, start long, end long, closes long"
    spans = materialize_and_free_shuffle(
        _partition_by_tile(combined).mapInArrow(
            partial(_verify_probes, passages), schema
        )
    )
    drop_scratch_tables(probes, replica_counts)
    return spans


def _compute_signatures(passages: PassageConfig, batches: Batches) -> Batches:
    band_seeds = np.arange(passages.bands * passages.band_hashes).reshape(
        passages.bands, -1
    )
    for batch in rebatch_by_bytes(batches, "text", size=2**19):
        shingled = ShingledBatch(batch["text"], passages)
        for seeds in band_seeds:
            firsts, counts, signatures = signature_runs(
                shingled.hashes, shingled.bounds, passages.width, seeds
            )
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "doc_id": batch["doc_id"].take(shingled.rows[firsts]),
                    "start": shingled.starts[firsts].astype(np.int32),
                    "end": shingled.ends[firsts + counts + passages.width - 2].astype(
                        np.int32
                    ),
                }
            )


def _extract_excerpts(passages: PassageConfig, batches: Batches) -> Batches:
    """Extract each run's text with its margins, aligned to word boundaries. Overlaps within a family are merged."""
    margin = passages.margin_bytes
    for batch in rebatch_by_bytes(batches, "text"):
        excerpts = []
        for doc_id, text, runs in zip(
            batch["doc_id"].to_pylist(), batch["text"], batch["runs"]
        ):
            content = text.as_buffer().to_pybytes()
            spans_by_family = defaultdict(list)
            for family, start, end in (
                runs.values.flatten().to_numpy().reshape(-1, 3).tolist()
            ):
                spans_by_family[family].append((max(start - margin, 0), end + margin))
            for family, spans in spans_by_family.items():
                for start, end in merge_spans(spans):
                    start = (
                        _WORD_TAIL_PATTERN.match(content, start).end() if start else 0
                    )
                    excerpts.append(
                        (
                            family,
                            doc_id,
                            start,
                            content[
                                start : _WORD_TAIL_PATTERN.match(content, end).end()
                            ],
                        )
                    )
        yield pa.record_batch(list(zip(*excerpts)), schema=_EXCERPT_SCHEMA)


def _iter_shingled_tiles(
    batches: Batches, passages: PassageConfig
) -> Iterator[tuple[pa.RecordBatch, ShingledBatch]]:
    for batch in rebatch_by_group(
        batches, "tile", lambda rows: estimate_row_bytes(rows, "own"), _CHUNK_BYTES
    ):
        yield batch, ShingledBatch(batch["own"], passages)


def _index_earliest_shingles(passages: PassageConfig, batches: Batches) -> Batches:
    """Yield the earliest document containing each shingle in each tile. Keys are consistent across a family's tiles."""
    for batch, shingled in _iter_shingled_tiles(batches, passages):
        _, first_indices = np.unique(
            shingled.within(batch["tile"].to_numpy()), return_index=True
        )
        earliest_docs = (
            batch.select(["tile", "doc_id"])
            .take(shingled.rows[first_indices])
            .rename_columns(["tile", "first_id"])
        )
        yield earliest_docs.add_column(
            0,
            "key",
            pa.array(shingled.within(batch["family"].to_numpy())[first_indices]),
        )


def _verify_tile_batches(passages: PassageConfig, batches: Batches) -> Batches:
    for batch, shingled in _iter_shingled_tiles(batches, passages):
        tiles = batch["tile"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        is_repeated = flag_repeated_shingles(
            shingled, tiles, doc_ids, np.ones(len(batch), bool)
        )
        _, spans = _mask_to_spans(batch, shingled, is_repeated)
        null_columns = {
            field.name: pa.nulls(len(spans["end"]), field.type)
            for field in _FINDINGS_SCHEMA
        }
        yield pa.record_batch(null_columns | spans, schema=_FINDINGS_SCHEMA)
        if "elsewhere" in batch.column_names and batch["elsewhere"].null_count < len(
            batch
        ):
            yield pa.RecordBatch.from_pylist(
                list(_iter_cross_tile_candidates(batch, shingled, is_repeated)),
                _FINDINGS_SCHEMA,
            )


def _iter_cross_tile_candidates(
    batch: pa.RecordBatch, shingled: ShingledBatch, is_repeated: np.ndarray
) -> Iterator[dict]:
    """Yield the sections that may have more matches in other tiles. A matching tile contains one of their ``keys``."""
    tiles = batch["tile"].to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    keys = shingled.within(batch["family"].to_numpy())
    shared_keys, source_ids, tile_counts = (
        field.to_numpy() for field in batch["elsewhere"].flatten().flatten()
    )
    shared_keys = hash_with_group(
        shared_keys, tiles[pc.list_parent_indices(batch["elsewhere"])]
    )
    key_indices = (
        pc.index_in(hash_with_group(keys, tiles[shingled.rows]), pa.array(shared_keys))
        .fill_null(-1)
        .to_numpy()
    )
    source_counts = np.where(
        (key_indices >= 0) & (source_ids[key_indices] < doc_ids[shingled.rows]),
        tile_counts[key_indices],
        0,
    )
    is_unresolved = shingled.explicable(source_counts) & ~is_repeated
    rarest = shingled.rarest(is_unresolved, source_counts)
    for section_start, section_end in (
        pairwise(get_run_offsets(shingled.sections(rarest))) if len(rarest) else ()
    ):
        positions = rarest[section_start:section_end]
        row = shingled.rows[rarest[section_start]]
        start, stop = shingled.around(positions[0], positions[-1])
        yield {
            "doc_id": doc_ids[row],
            "start": batch["start"][row].as_py() + shingled.starts[start],
            "home": tiles[row],
            "most_tiles": source_counts[positions].max(),
            "own": batch["own"][row]
            .as_buffer()[shingled.starts[start] : shingled.ends[stop - 1]]
            .to_pybytes(),
            "open": is_unresolved[start:stop].tobytes(),
            "keys": np.unique(keys[positions]),
        }


def _verify_probes(passages: PassageConfig, batches: Batches) -> Batches:
    """Yield the probe spans that match in each tile. ``closes`` holds the candidate's id if it is fully resolved."""
    for batch, shingled in _iter_shingled_tiles(batches, passages):
        is_source = np.asarray(batch["lead"].is_null())
        is_unresolved = np.zeros(len(shingled.rows), bool)
        is_unresolved[~is_source[shingled.rows]] = get_bytes_and_offsets(batch["open"])[
            0
        ]
        is_repeated = flag_repeated_shingles(
            shingled,
            batch["tile"].to_numpy(),
            batch["doc_id"].to_numpy(),
            is_source,
            is_unresolved,
        )
        rows, spans = _mask_to_spans(batch, shingled, is_repeated)
        still_unresolved = np.isin(rows, shingled.rows[is_unresolved & ~is_repeated])
        yield pa.record_batch(
            spans
            | {"closes": batch["lead"].take(pa.array(rows, mask=still_unresolved))}
        )


def _mask_to_spans(
    batch: pa.RecordBatch, shingled: ShingledBatch, is_repeated: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index of each run of repeated shingles and its byte span in the document."""
    firsts, lasts = shingled.runs(is_repeated)
    rows = shingled.rows[firsts]
    doc_ids, offsets = (batch[name].to_numpy()[rows] for name in ("doc_id", "start"))
    return rows, {
        "doc_id": doc_ids,
        "start": offsets + shingled.starts[firsts],
        "end": offsets + shingled.ends[lasts],
    }


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        output_rows = []
        for doc_id, text, byte_spans in zip(
            batch["doc_id"].to_pylist(), batch["text"], batch["cuts"].to_pylist()
        ):
            content = text.as_buffer().to_pybytes()
            segments = []
            char_spans = []
            byte_offset = char_offset = removed_words = 0
            for start, end in merge_spans(byte_spans):
                segments.append(content[byte_offset:start].decode())
                char_start = char_offset + len(segments[-1])
                byte_offset = end
                char_offset = char_start + len(content[start:end].decode())
                char_spans.append((char_start, char_offset))
                removed_words += len(content[start:end].split())
            output_rows.append(
                (
                    doc_id,
                    "".join(segments) + content[byte_offset:].decode(),
                    removed_words,
                    char_spans,
                )
            )
        yield pa.record_batch(list(zip(*output_rows)), schema=_OUTPUT_SCHEMA)
