"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The tags and words of a host's pages are concatenated into a token stream, and a suffix array finds long substrings
that recur on different pages. Blocks covered by those substrings are boilerplate; unique blocks are kept.

Unique text also determines the page body, so an ``<article>`` repeated on every page does not mask the real content.
Markup is only used where repetition is not enough: reader comments and rotating ads are unique but not article text.
A quotation inside the article is kept unless it appears on nearly every page, and republished articles are kept too.

A task processes one *shard* of a few megabytes at a time: several small hosts, or one part of a large host. A substring
that is frequent in a host is frequent in at least one of its parts, so per-part suffix arrays generate candidates,
which are then counted across all parts. The result doesn't depend on how a host is partitioned.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    rebatch_by_bytes,
    ranges,
)
from slotcast.llm.corpus import sanitize_text
from slotcast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PLAIN,
    Block,
    parse_blocks,
)
from slotcast.llm.suffix_array import (
    count_distinct_pages,
    count_pages_per_ngram,
    max_covering_page_count,
)
from slotcast.llm.url_filter import url_host
from slotcast.llm.words import shingles, split_words
from slotcast.operators.joins import skew_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.workspace import materialize

_BLOCK_TYPE = pa.struct(
    zip(
        Block._fields,
        (pa.string(), pa.string(), pa.int8(), pa.int32(), pa.int32(), pa.bool_()),
    )
)
_PARSED_SCHEMA = (
    "page_id long, url string, site long, site_pages long, shard long, "
    "blocks array<struct<text: string, markup: string, region: byte, doubts: int, container: int, "
    "mostly_links: boolean>>"
)
_COUNT_SCHEMA = "site long, substring long, pages long"
_TEXT_SCHEMA = "page_id long, url string, text string, n_blocks long, n_repeated_blocks long, n_kept_blocks long"
# Fixed cost added to each page's HTML size, so that shards of empty pages are also bounded.
_PAGE_OVERHEAD_BYTES = 256
_SHARDS_PER_TASK = 16
# Bytes by which repeated text (a menu, an ad and a footer) may exceed a short article without implying a reprint.
_REPRINT_MARGIN = 256


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for repetition-based boilerplate detection.

    A block is *repeated* if at least a ``cover`` fraction of its words is covered by substrings of ``min_tokens``
    tags and words that each occur on another page and on ``repeated_share`` of the host's pages. If the same holds
    for ``template_share`` of the pages, the block is part of the *template* and is removed even from the article.
    Where the markup identifies the main content, overriding it takes at least ``template_pages`` pages.
    """

    min_tokens: int = 8
    cover: float = 0.6
    repeated_share: float = 0.02
    template_share: float = 0.9
    template_pages: int = 10
    shard_bytes: int = 2**22

    def __post_init__(self):
        if self.min_tokens < 1 or not 0 < self.repeated_share <= self.template_share:
            raise ValueError(
                "a substring needs a token, and the template a share no less than the repeated one"
            )


def extract_main_text(
    pages: DataFrame, boilerplate: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks``, ``n_repeated_blocks`` and ``n_kept_blocks`` for every row.

    ``text`` holds the article's blocks in document order, one per line. It is empty if there are none, e.g. when
    ``html`` is null. Pages without a host are treated as a single host. Duplicate pages, including duplicate rows,
    each keep their article. Other columns are ignored, and empty input produces empty output. Each page is
    processed whole by a single task, which needs 10 to 20 times the page size in memory.
    """
    url = F.col("url").cast("string")
    site = F.xxhash64(url_host(url)).alias("site")
    pages = pages.select(
        F.col("page_id").cast("long"), url, site, sanitize_text("html")
    )
    sharded_pages, large_sites, shard_count = _shard_pages(
        pages, boilerplate.shard_bytes
    )
    num_partitions = max(
        min(2 * shard_count, get_shuffle_partitions(pages.sparkSession)),
        shard_count // _SHARDS_PER_TASK,
    )
    # All three passes reuse the same shuffle output.
    shards = (
        sharded_pages.mapInArrow(_parse_pages, _PARSED_SCHEMA)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )

    def find_candidates(shard: pa.Table) -> pa.Table:
        return _find_candidate_substrings(boilerplate, shard)

    def count_candidates(shard: pa.Table, substring_lists: pa.Table) -> pa.Table:
        return _count_candidate_substrings(boilerplate, shard, substring_lists)

    def extract_text(shard: pa.Table, substring_lists: pa.Table) -> pa.Table:
        return _extract_shard_text(boilerplate, shard, substring_lists)

    group_frequent = partial(
        _group_frequent_substrings, large_sites, boilerplate.repeated_share
    )
    candidates = group_frequent(
        shards.applyInArrow(find_candidates, _COUNT_SCHEMA),
        uncounted_share=_candidate_min_share(boilerplate),
    )
    frequent_substrings = group_frequent(
        shards.cogroup(candidates).applyInArrow(count_candidates, _COUNT_SCHEMA),
        uncounted_share=0,
    )
    return shards.cogroup(frequent_substrings).applyInArrow(extract_text, _TEXT_SCHEMA)


def _group_frequent_substrings(
    large_sites: DataFrame, share: float, counts: DataFrame, uncounted_share: float
) -> GroupedData:
    """For each shard of a large host, list the substrings that may occur on at least ``share`` of the host's pages."""
    totals = (
        counts.groupBy("site", "substring")
        .agg(F.sum("pages").alias("pages"))
        .join(large_sites, "site")
    )
    upper_bound = F.col("pages") + F.floor(uncounted_share * F.col("site_pages"))
    frequent = totals.where(
        upper_bound >= F.greatest(F.lit(2), share * F.col("site_pages"))
    )
    # Regardless of host size, list length is bounded by the mean tokens per page divided by half of ``share``.
    substring_lists = frequent.groupBy("site", "parts").agg(
        F.collect_list(F.struct("substring", "pages")).alias("found")
    )
    lists_per_part = substring_lists.selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    return lists_per_part.selectExpr("xxhash64(site, part) AS shard", "found").groupBy(
        "shard"
    )


def _shard_pages(
    pages: DataFrame, shard_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the pages with a ``shard`` column, the hosts that span multiple shards, and the shard count.

    ``site_pages`` is null except for pages of those multi-shard hosts.
    """
    load = F.least(
        (F.octet_length("html") + _PAGE_OVERHEAD_BYTES) / shard_bytes, F.lit(1.0)
    )
    site_stats = materialize(
        pages.groupBy("site").agg(
            F.sum(load).alias("load"), F.count("*").alias("site_pages")
        )
    )
    large_sites = materialize(
        site_stats.where("load > 1").selectExpr(
            "site", "site_pages", "ceil(load) AS parts"
        )
    )
    num_shared_shards, num_large_site_shards = site_stats.selectExpr(
        "coalesce(ceil(sum(IF(load > 1, NULL, load))), 1)",
        "coalesce(sum(IF(load > 1, ceil(load), 0)), 0)",
    ).first()
    part_expr = "pmod(xxhash64(page_id, url), parts)"
    shard_expr = f"IF(parts IS NULL, pmod(site, {num_shared_shards}), xxhash64(site, {part_expr})) AS shard"
    joined = skew_join(pages, large_sites, "site", "left", "page_id")
    return (
        joined.selectExpr("page_id", "url", "site", "site_pages", shard_expr, "html"),
        large_sites,
        num_shared_shards + num_large_site_shards,
    )


def _candidate_min_share(boilerplate: BoilerplateConfig) -> float:
    """Return the fraction of a shard's pages that a substring must occur on to become a candidate.

    The first pass therefore undercounts a substring by less than this fraction of the host's pages.
    """
    return boilerplate.repeated_share / 2


def _parse_pages(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "html"):
        blocks = pa.array(
            [parse_blocks(page) for page in batch["html"].to_pylist()],
            pa.list_(_BLOCK_TYPE),
        )
        yield batch.drop_columns("html").append_column("blocks", blocks)


class _TokenStream:
    """The concatenated tokens of a shard's pages. Each block contributes its tags followed by its words."""

    def __init__(self, pages: pa.Table, ngram_size: int):
        block_lists = pages["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.block_bounds = lengths_to_offsets(block_lists.value_lengths().to_numpy())
        interleave_indices = np.arange(2 * len(self.blocks)).reshape(2, -1).T.ravel()
        segments = pa.concat_arrays(
            [self.blocks.field("markup"), self.blocks.field("text")]
        ).take(interleave_indices)
        hashes, self.part_bounds, *_ = split_words(segments)
        self.bounds = self.part_bounds[2 * self.block_bounds]
        self.length = ngram_size
        # Salt tokens with the host hash so they never match across hosts and small hosts can share one sort.
        self.tokens = hashes + np.repeat(
            pages["site"].to_numpy(), np.diff(self.bounds)
        ).view(np.uint64)

    def sharing(self) -> np.ndarray:
        return count_pages_per_ngram(self.tokens, self.bounds, self.length)

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each substring's start position and the hash that identifies it across shards."""
        hashes, offsets = shingles(self.tokens, self.bounds, self.length)
        return ranges(self.bounds[:-1], np.diff(offsets)), hashes.view(np.int64)

    def find(self, target_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching substring and its index in ``target_hashes``."""
        starts, hashes = self.substrings()
        match_indices = pd.Index(target_hashes).get_indexer(hashes)
        return starts[match_indices >= 0], match_indices[match_indices >= 0]


def _is_partial_site(pages: pa.Table) -> bool:
    return pages["site_pages"].null_count < len(pages)


def _unpack_substring_counts(substring_lists: pa.Table) -> list[np.ndarray]:
    """Return a host's substring hashes and their page counts."""
    return [
        field.to_numpy()
        for field in substring_lists["found"].combine_chunks().flatten().flatten()
    ]


def _build_count_table(
    pages: pa.Table, substrings: np.ndarray, counts: np.ndarray
) -> pa.Table:
    site = pages["site"].take(np.zeros(len(substrings), np.int64))
    return pa.table({"site": site, "substring": substrings, "pages": counts})


def _find_candidate_substrings(
    boilerplate: BoilerplateConfig, pages: pa.Table
) -> pa.Table:
    stream = _TokenStream(
        pages if _is_partial_site(pages) else pages[:0], boilerplate.min_tokens
    )
    starts, hashes = stream.substrings()
    page_counts = stream.sharing()[starts]
    is_frequent = page_counts >= _candidate_min_share(boilerplate) * len(pages)
    substrings, first_indices = np.unique(hashes[is_frequent], return_index=True)
    return _build_count_table(
        pages, substrings, page_counts[is_frequent][first_indices]
    )


def _count_candidate_substrings(
    boilerplate: BoilerplateConfig, pages: pa.Table, substring_lists: pa.Table
) -> pa.Table:
    stream, (substrings, _) = _TokenStream(
        pages if len(substring_lists) else pages[:0], boilerplate.min_tokens
    ), _unpack_substring_counts(substring_lists)
    starts, match_indices = stream.find(substrings)
    counts = count_distinct_pages(
        match_indices, offsets_to_row_indices(stream.bounds)[starts]
    )
    return _build_count_table(
        pages, substrings[np.flatnonzero(counts)], counts[counts > 0]
    )


def _extract_shard_text(
    boilerplate: BoilerplateConfig, pages: pa.Table, substring_lists: pa.Table
) -> pa.Table:
    stream = _TokenStream(pages, boilerplate.min_tokens)
    if _is_partial_site(pages):
        substrings, counts = _unpack_substring_counts(substring_lists)
        starts, match_indices = stream.find(substrings)
        page_counts = np.ones(len(stream.tokens), np.int64)
        site_pages = pages["site_pages"].to_numpy()
        page_counts[starts] = counts[match_indices]
    else:
        _, site_indices, site_sizes = np.unique(
            pages["site"].to_numpy(), return_inverse=True, return_counts=True
        )
        page_counts = stream.sharing()
        site_pages = site_sizes[site_indices]
    offsets = stream.block_bounds
    is_repeated, is_template = _flag_repeated_blocks(
        stream, page_counts, site_pages[offsets_to_row_indices(offsets)], boilerplate
    )

    texts, _, *markup_features = stream.blocks.flatten()
    features = (
        pc.binary_length(texts).to_numpy(),
        *map(np.asarray, markup_features),
        is_repeated,
        is_template,
    )
    keep_mask = np.zeros(len(texts), bool)
    for start, end in pairwise(offsets.tolist()):
        keep_mask[start:end] = _select_article_blocks(
            *(feature[start:end] for feature in features)
        )
    kept_offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pc.binary_join(
                to_list_array(texts.filter(keep_mask), kept_offsets), "\n"
            ),
            "n_blocks": np.diff(offsets),
            "n_repeated_blocks": np.diff(lengths_to_offsets(is_repeated)[offsets]),
            "n_kept_blocks": np.diff(kept_offsets),
        }
    )


def _flag_repeated_blocks(
    stream: _TokenStream,
    page_counts: np.ndarray,
    site_pages: np.ndarray,
    boilerplate: BoilerplateConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the repeated blocks and the template blocks."""
    covering_counts = max_covering_page_count(page_counts, boilerplate.min_tokens)

    def is_covered(share: float, min_pages: np.ndarray | int) -> np.ndarray:
        thresholds = np.repeat(
            np.maximum(share * site_pages, min_pages), np.diff(stream.part_bounds[::2])
        )
        covered_words = np.diff(
            lengths_to_offsets(covering_counts >= thresholds)[stream.part_bounds]
        )[1::2]
        return covered_words >= boilerplate.cover * np.diff(stream.part_bounds)[1::2]

    min_template_pages = np.where(
        np.asarray(stream.blocks.field("region")) == PLAIN,
        2,
        boilerplate.template_pages,
    )
    return is_covered(boilerplate.repeated_share, 2), is_covered(
        boilerplate.template_share, min_template_pages
    )


def _select_article_blocks(
    sizes: np.ndarray,
    regions: np.ndarray,
    boilerplate_scores: np.ndarray,
    container_ids: np.ndarray,
    is_mostly_links: np.ndarray,
    is_repeated: np.ndarray,
    is_template: np.ndarray,
) -> np.ndarray:
    """Return a mask of one page's blocks to keep: unique body blocks, plus quoted or republished article text."""
    is_content = (regions != FURNITURE) & ((regions != PLAIN) | ~is_mostly_links)
    if not is_content.any():
        return is_content
    region, max_score = _locate_body(
        sizes[is_content],
        regions[is_content],
        boilerplate_scores[is_content],
        is_repeated[is_content],
    )
    in_body = is_content & (regions == region) & (boilerplate_scores <= max_score)
    keep_mask = in_body & ~is_repeated
    non_template = in_body & ~is_template
    # If most of the non-template text is repeated, the article itself is republished on other pages.
    is_reprint = (
        not keep_mask.any()
        or sizes[keep_mask].sum() + _REPRINT_MARGIN
        < sizes[non_template & is_repeated].sum()
    )
    if region == ARTICLE or is_reprint:
        keep_mask = non_template
    if region == PLAIN:
        container_sizes = Counter()
        for index in np.flatnonzero(
            non_template if non_template.any() else in_body
        ).tolist():
            container_sizes[container_ids[index]] += sizes[index]
        in_body &= container_ids == max(container_sizes, key=container_sizes.get)
    # If the body is mostly template text, the host's pages are duplicates of one article, so keep the whole body.
    return (
        keep_mask | in_body
        if sizes[in_body & non_template].sum() < sizes[in_body & is_template].sum()
        else keep_mask
    )


def _locate_body(
    sizes: np.ndarray,
    regions: np.ndarray,
    boilerplate_scores: np.ndarray,
    is_repeated: np.ndarray,
) -> tuple[int, int]:
    """Return the region of the page body and the maximum boilerplate score allowed for its blocks.

    The lowest-scoring blocks of the highest region are preferred. If they score higher than the best candidate from
    the lower regions, or tie with it but have no unique text, they must be at least as long as its unique text.
    """
    best, best_unique_bytes = (PLAIN, 0), 0
    for region in (PLAIN, MAIN, ARTICLE):
        if (regions == region).any():
            min_score = boilerplate_scores[regions == region].min()
            is_candidate = (regions == region) & (boilerplate_scores == min_score)
            unique_bytes = sizes[is_candidate & ~is_repeated].sum()
            if (
                min_score < best[1]
                or (min_score == best[1] and unique_bytes)
                or sizes[is_candidate].sum() >= best_unique_bytes
            ):
                best = (region, min_score)
                best_unique_bytes = unique_bytes
    return best
