"""Pack conversations into prefix trees for training, so that shared leading turns are emitted only once.

Conversations are sorted by their turn hashes, making those with a common prefix adjacent. The sorted order is
split into equal-sized shards, even under heavy skew such as a third of all conversations sharing a prefix. Shards
are assigned from the hashes alone, so the text is shuffled only once. Each task merges its conversations into
trees of bounded length and serializes each tree depth-first as one training sequence.

Position ids are relative to the start of the conversation. Each token attends to the earlier tokens in its turn and
to the intervals of that turn's ancestors, which is the same context it would have in the unpacked conversation.

A conversation larger than a shard gets its own tree, written in *parts*: ranges of turns are encoded in parallel,
then shifted by the number of preceding tokens. No task has to hold the whole conversation, regardless of turn count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import Batches, iter_rows, rebatch_by_cost
from slotcast.llm.chat_template import ChatTemplate, ChatTokenizer, Turn
from slotcast.llm.corpus import (
    LARGE_ROW_PARQUET_OPTIONS,
    repartition_by_shard,
    limit_arrow_batch_size,
    sanitize_text,
)
from slotcast.operators.joins import skew_join
from slotcast.operators.ordering import with_running_totals
from slotcast.sources.workspace import drop_scratch_tables, materialize

_TOKEN_COLUMN_DTYPES = {
    "token_ids": np.int32,
    "position_ids": np.int64,
    "loss_weights": np.int32,
}
_INTERVAL_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        **{
            name: pa.list_(pa.from_numpy_dtype(dtype))
            for name, dtype in _TOKEN_COLUMN_DTYPES.items()
        },
        "turns": pa.list_(
            pa.struct(
                [
                    *_INTERVAL_FIELDS,
                    ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
                ]
            )
        ),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int64())])
        ),
    }
)
_PART_SCHEMA = _TREE_SCHEMA.append(pa.field("place", pa.int64()))
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
    }
)
# Fixed per-turn overhead, so that shards of empty turns are also bounded.
_TURN_OVERHEAD_BYTES = 32
# Range partition bounds are computed from a sample on the driver, so the text key is truncated to this length.
_BOUND_CHARACTERS = 64


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: a tree accepts conversations until it would exceed ``max_tokens`` or ``max_conversations``.

    Trees never span shards of ``shard_bytes``, except for oversized conversations, where each part stays in one shard.
    """

    max_tokens: int = 16_384
    max_conversations: int = 4_096
    shard_bytes: int = 2**20

    def __post_init__(self):
        if min(self.max_tokens, self.max_conversations, self.shard_bytes) < 1:
            raise ValueError(f"every limit of a tree must be positive: {self}")


def format_conversations(
    df: DataFrame, tokenizer: ChatTokenizer, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per tree or tree part.

    ``token_ids``, ``position_ids`` and ``loss_weights`` are parallel arrays. A weight is 0 outside the loss mask,
    and otherwise the number of conversations in the tree that contain the token. ``turns`` holds each turn's
    ``start`` and ``end`` and the merged intervals of its ``ancestors``. ``conversations`` holds each conversation's
    ``last_turn``. ``tree_id`` is the minimum ``conv_id``. A tree spans ``parts`` rows, whose arrays concatenate in
    order of ``offset``, the number of preceding tokens. Input partitioning affects only the boundaries between
    parts, not the trees themselves.

    Turns are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated as empty, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and
    empty input produces empty output. Conversations are never truncated: one exceeding ``max_tokens`` gets its own
    tree, and one exceeding ``shard_bytes`` does not share that tree even with exact duplicates. A single turn is
    never split, so its text must fit in one task.
    """
    columns = (
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    turn_bytes = F.expr(
        f"{_TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text)"
    )
    turns_df = (
        limit_arrow_batch_size(df)
        .select(*columns)
        .where("conv_id IS NOT NULL")
        .withColumn("bytes", turn_bytes)
    )
    build_args = (
        tokenizer.template,
        df.sparkSession.sparkContext.broadcast(tokenizer.encoding),
        packing,
    )
    oversized_df = (
        turns_df.groupBy("conv_id")
        .agg((F.sum("bytes") > packing.shard_bytes).alias("is_long"))
        .where("is_long")
    )
    if oversized_df.isEmpty():
        return _build_unsplit_trees(turns_df, *build_args)
    flagged_df = skew_join(turns_df, materialize(oversized_df), "conv_id", "left")
    unsplit_df = _build_unsplit_trees(flagged_df.where("is_long IS NULL"), *build_args)
    return unsplit_df.unionByName(
        _build_split_trees(flagged_df.where("is_long"), *build_args)
    )


def read_conversations(trees: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Decode each conversation's ``formatted`` text and unescaped ``turns`` from the tokens its last turn attends to.

    ``loss_text`` is the unescaped text covered by the loss mask. Invalid position ids raise an error.
    A multi-part tree produces one row per part, with that part's ``offset``.
    """
    encoding_broadcast = trees.sparkSession.sparkContext.broadcast(tokenizer.encoding)
    return trees.mapInArrow(
        partial(_decode_trees, tokenizer.template, encoding_broadcast),
        from_arrow_schema(_DECODED_SCHEMA),
    )


def _build_unsplit_trees(
    turns_df: DataFrame,
    template: ChatTemplate,
    encoding: Broadcast,
    packing: PackingConfig,
) -> DataFrame:
    sort_keys = "shard", "place", "conv_id", F.asc_nulls_last("turn"), "role", "text"
    sharded_df = (
        _shard_turns(turns_df, packing.shard_bytes)
        .sortWithinPartitions(*sort_keys)
        .select("shard", "conv_id", "role", "text")
    )
    trees = sharded_df.mapInArrow(
        partial(_pack_trees, template, encoding, packing),
        from_arrow_schema(_TREE_SCHEMA),
    )
    return trees.selectExpr("*", "0L AS offset", "1L AS parts")


def _build_split_trees(
    turns_df: DataFrame,
    template: ChatTemplate,
    encoding: Broadcast,
    packing: PackingConfig,
) -> DataFrame:
    """Build one unbranched tree per conversation, in which a turn's ancestors are all preceding tokens."""
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role"
    partitioned_df = turns_df.repartitionByRange(
        *sort_keys, F.substring("text", 1, _BOUND_CHARACTERS)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "text").withColumn(
        "place", F.monotonically_increasing_id()
    )
    pack_fn = partial(_pack_parts, template, encoding, packing)
    packed_df = sorted_df.select(
        "conv_id", "place", "role", "text", "bytes"
    ).mapInArrow(pack_fn, from_arrow_schema(_PART_SCHEMA))
    parts_df = materialize(packed_df, LARGE_ROW_PARQUET_OPTIONS)

    sizes_df = parts_df.selectExpr(
        "tree_id",
        "place",
        "array_max(turns.end) AS tokens",
        "bigint(size(turns.end)) AS turns",
    )
    sum_exprs = {"reached": "tokens", "turn_no": "turns", "part_no": "1L"}
    offsets_df = with_running_totals(
        sizes_df, ["place"], sum_exprs, within=["tree_id"]
    ).selectExpr(
        "place",
        "reached - tokens AS offset",
        "part_no_total AS parts",
        "IF(part_no = part_no_total, array(struct(tree_id AS conv_id, turn_no - 1 AS last_turn)), array()) AS ending",
    )
    ancestors_sql = "IF(offset + turn.start > 0, array(struct(0L AS start, offset + turn.start AS end)), array())"
    shifted_turn_sql = f"struct(offset + turn.start AS start, offset + turn.end AS end, {ancestors_sql} AS ancestors)"
    shifted_cols = {
        "position_ids": F.expr("transform(position_ids, own -> offset + own)"),
        "turns": F.expr(f"transform(turns, turn -> {shifted_turn_sql})"),
        "conversations": F.col("ending"),
    }
    return (
        skew_join(parts_df, materialize(offsets_df), "place", spread_by="place")
        .withColumns(shifted_cols)
        .drop("place", "ending")
    )


def _shard_turns(turns_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition turns by ``shard``. Conversations that share a first turn also get a byte offset, ``place``."""
    turn_hashes_sql = "collect_list(struct(turn IS NULL AS late, turn, xxhash64(role, text) AS digest))"
    paths_df = turns_df.groupBy("conv_id").agg(
        F.expr(f"sort_array({turn_hashes_sql}).digest AS path"),
        F.expr("sum(bytes) AS bytes"),
    )
    paths_df = materialize(paths_df.selectExpr("*", "path[0] AS root"))
    shared_roots_df = materialize(
        paths_df.groupBy("root").count().where("count > 1").select("root")
    )
    shared_paths_df = skew_join(paths_df, shared_roots_df, "root", spread_by="conv_id")
    cumulative_df = with_running_totals(
        shared_paths_df, ["path", "conv_id"], {"reached": "bytes"}
    )
    offsets_df = materialize(
        cumulative_df.selectExpr("conv_id", "reached - bytes AS place", "bytes")
    )
    shared_bytes, total_bytes = (
        df.selectExpr("coalesce(sum(bytes), 0)").first()[0]
        for df in (offsets_df, paths_df)
    )
    drop_scratch_tables(paths_df, shared_roots_df)

    num_range_shards = math.ceil(shared_bytes / shard_bytes)
    num_hash_shards = max(1, math.ceil((total_bytes - shared_bytes) / shard_bytes))
    shard = F.expr(
        f"coalesce(place div {shard_bytes}, {num_range_shards} + pmod(xxhash64(conv_id), {num_hash_shards}))"
    )
    sharded_df = skew_join(
        turns_df, offsets_df.drop("bytes"), "conv_id", "left", spread_by="turn"
    ).withColumn("shard", shard)
    return repartition_by_shard(
        sharded_df, num_range_shards + num_hash_shards, shard_bytes
    )


@dataclass(eq=False)
class _Node:
    ids: np.ndarray
    learned: np.ndarray
    holders: int = 0
    ending_here: list[int] = field(default_factory=list)
    children: dict[Turn, "_Node"] = field(default_factory=dict)


class _PrefixTree:
    def __init__(self):
        self._roots: dict[Turn, _Node] = {}
        self.tokens = self.conversations = 0

    def shared_path(self, turns: Sequence[Turn]) -> list[_Node]:
        """Return the nodes of the longest prefix of ``turns`` already in the tree."""
        path, children = [], self._roots
        for turn in turns:
            if turn not in children:
                break
            path.append(children[turn])
            children = path[-1].children
        return path

    def add(
        self,
        conv_id: int,
        turns: Sequence[Turn],
        encoded_turns: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        children = self._roots
        for turn, (ids, loss_mask) in zip(turns, encoded_turns):
            if turn not in children:
                children[turn] = _Node(ids, loss_mask)
                self.tokens += len(ids)
            node = children[turn]
            node.holders += 1
            children = node.children
        node.ending_here.append(conv_id)
        self.conversations += 1

    def depth_first(self) -> pa.RecordBatch:
        token_arrays = []
        turns = []
        conversations = []
        start = 0
        stack = [(node, []) for node in reversed(self._roots.values())]
        while stack:
            node, ancestors = stack.pop()
            end = start + len(node.ids)
            prefix_len = sum(hi - lo for lo, hi in ancestors)
            token_arrays.append(
                (
                    node.ids,
                    np.arange(prefix_len, prefix_len + len(node.ids)),
                    node.learned * node.holders,
                )
            )
            conversations += [(conv_id, len(turns)) for conv_id in node.ending_here]
            turns.append((start, end, ancestors))
            is_contiguous = ancestors and ancestors[-1][1] == start
            child_ancestors = (
                [*ancestors[:-1], (ancestors[-1][0], end)]
                if is_contiguous
                else [*ancestors, (start, end)]
            )
            stack += [
                (child, child_ancestors) for child in reversed(node.children.values())
            ]
            start = end
        row = {
            name: [np.concatenate(arrays, dtype=_TOKEN_COLUMN_DTYPES[name])]
            for name, arrays in zip(_TOKEN_COLUMN_DTYPES, zip(*token_arrays))
        }
        row |= {
            "tree_id": [min(conversations)[0]],
            "turns": [turns],
            "conversations": [conversations],
        }
        return pa.record_batch(row, schema=_TREE_SCHEMA)


def _iter_conversations(batches: Batches) -> Iterator[tuple[int, int, list[Turn]]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (shard, conv_id), conv_rows in groupby(rows, lambda row: row[:2]):
        yield shard, conv_id, [Turn(*row[2:]) for row in conv_rows]


def _pack_trees(
    template: ChatTemplate,
    encoding: Broadcast,
    packing: PackingConfig,
    batches: Batches,
) -> Batches:
    tokenizer = ChatTokenizer(template, encoding.value)
    for _, conversations in groupby(
        _iter_conversations(batches), lambda conversation: conversation[0]
    ):
        tree = _PrefixTree()
        for _, conv_id, turns in conversations:
            encoded_prefix = [
                (node.ids, node.learned) for node in tree.shared_path(turns)
            ]
            encoded_suffix = [
                tokenizer.encode(turn) for turn in turns[len(encoded_prefix) :]
            ]
            exceeds_max_tokens = (
                encoded_suffix
                and tree.tokens + sum(len(ids) for ids, _ in encoded_suffix)
                > packing.max_tokens
            )
            if tree.conversations and (
                exceeds_max_tokens or tree.conversations == packing.max_conversations
            ):
                yield tree.depth_first()
                tree = _PrefixTree()
            tree.add(conv_id, turns, encoded_prefix + encoded_suffix)
        yield tree.depth_first()


def _pack_parts(
    template: ChatTemplate,
    encoding: Broadcast,
    packing: PackingConfig,
    batches: Batches,
) -> Batches:
    """Pack each run of consecutive turns as a standalone conversation, tagged with its first turn's ``place``."""
    tokenizer = ChatTokenizer(template, encoding.value)
    for batch in rebatch_by_cost(
        batches, lambda rows: rows["bytes"].to_numpy(), packing.shard_bytes
    ):
        for conv_id, conv_rows in groupby(
            zip(*batch.to_pydict().values()), lambda row: row[0]
        ):
            _, row_ids, roles, texts, _ = zip(*conv_rows)
            tree = _PrefixTree()
            turns = list(map(Turn, roles, texts))
            tree.add(conv_id, turns, list(map(tokenizer.encode, turns)))
            yield tree.depth_first().append_column("place", pa.array(row_ids[:1]))


def _iter_visible_tokens(tree: pa.StructScalar) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each conversation in a tree row and the indices of its tokens within that row."""
    if tree["parts"].as_py() > 1:
        yield tree["tree_id"].as_py(), np.arange(len(tree["token_ids"]))
        return
    turns = tree["turns"].as_py()
    for conversation in tree["conversations"].as_py():
        last_turn = turns[conversation["last_turn"]]
        index_ranges = [
            np.arange(interval["start"], interval["end"])
            for interval in (*last_turn["ancestors"], last_turn)
        ]
        yield conversation["conv_id"], np.concatenate(index_ranges)


def _decode_trees(
    template: ChatTemplate, encoding: Broadcast, batches: Batches
) -> Batches:
    tokenizer = ChatTokenizer(template, encoding.value)
    for tree in iter_rows(batches):
        ids, positions, weights = (
            tree[name].values.to_numpy() for name in _TOKEN_COLUMN_DTYPES
        )
        offset, conversations = tree["offset"].as_py(), []
        for conv_id, indices in _iter_visible_tokens(tree):
            if not np.array_equal(positions[indices], offset + np.arange(len(indices))):
                raise ValueError(
                    f"the positions of conversation {conv_id} don't count its tokens"
                )
            formatted = tokenizer.decode(ids[indices])
            loss_text = template.unescape(
                tokenizer.decode(ids[indices][weights[indices] > 0])
            )
            metadata = conv_id, tree["tree_id"].as_py(), offset, len(indices)
            conversations.append(
                (*metadata, formatted, template.parse(formatted), loss_text)
            )
        yield pa.record_batch(list(zip(*conversations)), schema=_DECODED_SCHEMA)
