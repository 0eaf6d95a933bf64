"""All chat turns in these tests are synthetic."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.chat_digests import digest_conversations
from slotcast.llm.chat_template import ChatTemplate, ChatTokenizer, Turn
from slotcast.llm.chat_trees import (
    PackingConfig,
    format_conversations,
    read_conversations,
)
from slotcast.llm.corpus import read_corpus
from slotcast.llm.queries import (
    CONVERSATION_DIGESTS_SQL,
    chat_training_trees,
    conversation_digests,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_random_text,
    run_reference_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, values

load_tokenizer = cache(ChatTokenizer.load)
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark, table).selectExpr(
        "*", "1 AS shard", "2 AS place"
    )


def make_branching_chats(count: int) -> dict[int, list[Turn]]:
    """Generate chats where half share a system prompt, many are duplicates, and some are prefixes of others."""
    rng = random.Random(0)

    def make_chat(conv_id: int) -> list[Turn]:
        system_turn = Turn(
            "system",
            generate_random_text("common" if conv_id % 2 else conv_id // 6, 20),
        )
        roles = ["user", "assistant"] * 2
        return [
            system_turn,
            *(
                Turn(role, generate_random_text(rng.randrange(3), 5))
                for role in roles[: rng.randrange(5)]
            ),
        ]

    return {conv_id: make_chat(conv_id) for conv_id in range(count)}


def flatten_chats(chats: dict[int, list[Turn]]) -> list[tuple]:
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]


def test_round_trip_matches_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "\\",
        "<\\/s> \\\\[ROLE]",
        "ends in <",
    ]
    texts += [generate_random_text(0, 30_000), " " * 300_000]
    roles = ["assistant", "user", None, "", "tool [TEXT]", "Assistant", "system"]
    rows = [(900 + i % 3, i, roles[i % 7], text) for i, text in enumerate(texts * 2)]
    rows += [
        (910, 0, "assistant", "b"),
        (910, None, "user", "c"),
        (910, 0, "assistant", "a"),
        (910, 0, "", None),
    ] * 2
    write_corpus(
        tmp_path, "conversations", [dict(zip(SCHEMA.names, row)) for row in rows]
    )
    expected = run_reference_sql(CONVERSATION_DIGESTS_SQL, tmp_path)
    assert_same_rows(
        conversation_digests(read_corpus(spark, str(tmp_path), "conversations")),
        expected,
    )
    conv_ids_df = chat_training_trees(spark, str(tmp_path)).selectExpr(
        "explode(conversations.conv_id)"
    )
    assert values(conv_ids_df) == sorted(expected["conv_id"].to_pylist())


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(),
        PackingConfig(max_tokens=200, max_conversations=7, shard_bytes=3_000),
    ],
)
def test_trees_yield_same_training_examples_as_unpacked_conversations(
    either_spark, packing
):
    chats = make_branching_chats(120)
    trees = format_conversations(
        make_turns_df(either_spark, flatten_chats(chats)), load_tokenizer(), packing
    ).collect()
    # A training example is a token plus all the tokens it attends to, with their positions.
    expected, actual = Counter(), Counter()
    for turns in chats.values():
        token_ids, loss_mask = (
            np.concatenate(parts).tolist()
            for parts in zip(*map(load_tokenizer().encode, turns))
        )
        expected.update(
            tuple(enumerate(token_ids[: i + 1])) for i in np.flatnonzero(loss_mask)
        )
    for tree in trees:
        tokens, prefixes = list(zip(tree.position_ids, tree.token_ids)), set()
        assert [turn.start for turn in tree.turns] == [
            0,
            *(turn.end for turn in tree.turns[:-1]),
        ]
        for turn in tree.turns:
            context = [
                token for start, end in turn.ancestors for token in tokens[start:end]
            ]
            prefixes.add((*context, *tokens[turn.start : turn.end]))
            for i in range(turn.start, turn.end):
                actual[(*context, *tokens[turn.start : i + 1])] += tree.loss_weights[i]
        assert (
            len(prefixes) == len(tree.turns)
            and tree.tree_id == min(tree.conversations).conv_id
        )
        is_one_conversation = tree.position_ids == list(range(len(tokens)))
        assert len(tokens) <= packing.max_tokens or is_one_conversation
        assert len(tree.conversations) <= packing.max_conversations
    assert +actual == expected
    assert sorted(
        conv_id for tree in trees for conv_id, _ in tree.conversations
    ) == list(chats)


def test_shared_turns_are_emitted_once_and_depth_first(spark):
    a, b, c, d, e = (
        Turn(role, text) for role, text in zip(["user", "assistant"] * 3, "abcde")
    )
    chats = {1: [a, b, c], 2: [a, d], 3: [a, b, e], 4: [a, b]}
    (tree,) = format_conversations(
        make_turns_df(spark, flatten_chats(chats)), load_tokenizer()
    ).collect()
    order = "".join(
        load_tokenizer().decode(np.array(tree.token_ids[start + 1 : end - 1]))
        for start, end, _ in tree.turns
    )
    assert order in ("abced", "abecd", "adbce", "adbec")
    assert dict(zip(order, tree.position_ids[::3])) == {
        "a": 0,
        "b": 3,
        "c": 6,
        "d": 3,
        "e": 6,
    }
    assert dict(zip(order, tree.loss_weights[1::3])) == {
        "a": 0,
        "b": 3,
        "c": 0,
        "d": 1,
        "e": 0,
    }
    grandchild_ancestors = [(0, 6)] if order[1] == "b" else [(0, 3), (6, 9)]
    assert all(
        tree.turns[order.index(name)].ancestors == grandchild_ancestors for name in "ce"
    )


def test_common_prefix_is_split_across_shards_regardless_of_partitioning(
    spark, large_spark
):
    rows = flatten_chats(make_branching_chats(300))
    packing = PackingConfig(shard_bytes=5_000)
    first_df, second_df = (
        format_conversations(
            make_turns_df(session, input_rows), load_tokenizer(), packing
        )
        for session, input_rows in ((spark, rows), (large_spark, rows[::-1]))
    )
    assert values(first_df) == values(second_df)
    sizes = values(first_df.selectExpr("size(conversations)"))
    assert len(sizes) > 10 and 10 < max(sizes) < 35


def test_skewed_conversation_is_split_into_parts_that_concatenate_to_its_tree(
    either_spark,
):
    roles = ["user", "assistant", None]
    texts = [*EDGE_CASE_TEXTS, "</s>\\", "ends in <"]
    rows = [
        (
            -7,
            i // 2,
            roles[i % 3],
            texts[i % len(texts)] if i % 4 else generate_random_text(i, 9),
        )
        for i in range(300)
    ]
    rows += [(-7, None, "assistant", f"{'alike ' * 12}{i % 30}") for i in range(60)]
    rows += [
        (-8, 0, "assistant", generate_random_text(0, 900)),
        *((-9, i, None, None) for i in range(100)),
    ]
    turns_df = make_turns_df(
        either_spark, rows + flatten_chats(make_branching_chats(200))
    )
    unsplit_df = format_conversations(
        turns_df, load_tokenizer(), PackingConfig(max_conversations=1)
    )
    split_df = format_conversations(
        turns_df, load_tokenizer(), PackingConfig(shard_bytes=2_000)
    )

    all_parts = sorted(
        split_df.where("tree_id < 0").collect(), key=lambda part: part.offset
    )
    for tree in unsplit_df.where("tree_id < 0").collect():
        parts = [part for part in all_parts if part.tree_id == tree.tree_id]
        assert {part.parts for part in parts} == {len(parts)} and (len(parts) == 1) == (
            tree.tree_id == -8
        )
        assert all(
            part.offset == part.turns[0].start and len(part.turns) < 70
            for part in parts
        )
        for column in (
            "token_ids",
            "position_ids",
            "loss_weights",
            "turns",
            "conversations",
        ):
            assert [entry for part in parts for entry in part[column]] == tree[column]
    assert_same_rows(
        digest_conversations(split_df, load_tokenizer()),
        digest_conversations(unsplit_df, load_tokenizer()),
    )


def test_handles_nulls_oversized_conversations_and_empty_input(spark):
    long_text = generate_random_text(0, 500)
    turns_df = make_turns_df(
        spark,
        [
            (None, 0, "user", "a"),
            (1, 0, "user", long_text),
            (2, 0, "user", long_text),
            (3, None, None, None),
        ],
    )
    actual = by_id(
        read_conversations(
            format_conversations(
                turns_df, load_tokenizer(), PackingConfig(max_tokens=9)
            ),
            load_tokenizer(),
        )
    )
    assert {conv_id: row["tree_id"] for conv_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert (actual[2]["formatted"], actual[3]["formatted"]) == (
        f"[INST]{long_text}[/INST]",
        "[ROLE][TEXT][/TEXT]",
    )
    assert conversation_digests(make_turns_df(spark, [])).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string():
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [*template.controls, "\\", "<", "[", "/", "s>", "INST]", "\n", "é"]
    for _ in range(500):
        role, text = (
            "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2)
        )
        turns = [Turn("user", text), Turn(role, text), Turn("assistant", role)]
        assert not any(
            control in template.escape(text) for control in template.controls
        )
        assert (
            template.parse(
                "".join(
                    load_tokenizer().decode(load_tokenizer().encode(turn)[0])
                    for turn in turns
                )
            )
            == turns
        )
    with pytest.raises(ValueError, match="no conversation"):
        template.parse("[INST]never closed")


def test_long_text_matches_single_pass_encoding_and_loss_mask_can_include_closing_delimiter():
    text = "\n\n  ".join(generate_random_text(seed, 900) for seed in range(9))
    token_ids, loss_mask = ChatTokenizer(
        ChatTemplate(learn_closing=True), load_tokenizer().encoding
    ).encode(Turn("assistant", text))
    assert token_ids[1:-1].tolist() == load_tokenizer().encoding.encode_ordinary(text)
    assert loss_mask.tolist() == [False] + [True] * (len(token_ids) - 1)


@pytest.mark.parametrize(
    "marks",
    [("<a", "<ab"), ("<a>", "<a>"), ("<a>", "[<b]"), ("x", "<b>"), ("<\\a>", "<b>")],
)
def test_rejects_ambiguous_control_strings(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": marks})
