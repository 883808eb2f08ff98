"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftide.llm import queries
from shelftide.llm.prefix_trie import SparseTable, build_trie, build_conversation_steps
from tests.llm.samples import EDGE_CASE_TEXTS, sorted_tuples, read_sample_rows, table


def make_conversations_df(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(
        spark,
        [(*row, 3, "x") for row in rows],
        **types,
        count=pa.int64(),
        path=pa.string(),
    )


def turns_by_conversation(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns.items()
    }


def brute_force_trie_nodes(paths):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(
                [path[: depth + 1]] if depth < len(path) else []
            )
    leaf_counts, saved_tokens, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_ids_hash = sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
            ).encode()
        ).hexdigest()
        parent = members[node[:-1]][0] if node else None
        nodes.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                terminal_ids_hash,
            )
        )
    return sorted_tuples(nodes)


def generate_branching_rows(seed, num_conversations):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            "user",
            rng.choices(["hello", "ok", "\U0001f600", ""], [6, 2, 1, 1])[0],
        )
        for conv_id in rng.sample(range(-50, 1000), num_conversations)
        for turn in range(rng.randint(1, 6))
    ]


def test_sample_conversations_match_brute_force(spark, corpus):
    paths = turns_by_conversation(
        read_sample_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    )
    assert sorted_tuples(
        queries.shared_prefixes(spark, corpus).collect()
    ) == brute_force_trie_nodes(paths)


@pytest.mark.parametrize(
    "block_turns, leg_turns",
    [(6, 1000), (70, 1000), (10**6, 1000), (20, 1), (70, 2), (10**6, 3)],
)
def test_aggregates_nodes_across_blocks_and_subtrees_across_segments(
    spark, block_turns, leg_turns
):
    rows = generate_branching_rows(block_turns, 120)
    trie = build_trie(
        build_conversation_steps(make_conversations_df(spark, rows)),
        block_turns,
        leg_turns,
    )
    paths = turns_by_conversation(rows)
    assert sorted_tuples(
        queries.describe_trie(trie).collect()
    ) == brute_force_trie_nodes(paths)
    ranks = trie.members.collect()
    for node in trie.nodes.collect():
        member_ids = {
            conv_id
            for conv_id, rank in ranks
            if node.first_rank <= rank <= node.last_rank
        }
        prefix = paths[node.conv_id][: node.depth]
        assert member_ids == {
            conv_id for conv_id, path in paths.items() if path[: node.depth] == prefix
        }


def test_handles_nulls_ties_duplicates_and_long_inputs(spark):
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(3, None, "", None), (3, -5, None, ""), (None, 0, "user", "nobody's")]
    rows += [
        (4, 0, "b", "a"),
        (4, 0, "a", "b"),
        (4, 0, "a", "b"),
        (5, 1, "a", "b"),
        (5, 2, "a", "b"),
        (6, 0, "ab", ""),
    ]
    rows += [
        (conv_id, 0, "user", "long " * 400_000 + suffix)
        for conv_id, suffix in ((7, "a"), (8, "a"), (2**63 - 1, "b"))
    ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (10, 11)
        for turn in range(600 + conv_id)
    ]
    trie = build_trie(
        build_conversation_steps(make_conversations_df(spark, rows)), block_turns=300
    )
    assert sorted_tuples(
        queries.describe_trie(trie).collect()
    ) == brute_force_trie_nodes(turns_by_conversation(rows))


def test_skewed_conversations_are_processed_in_segments(spark, hot_keys):
    texts = [f"step {n if n % 10 else 0}" for n in range(300)]
    # The third conversation reorders the segments of the first; the fourth differs in a single early turn.
    conversations = [
        texts,
        texts[:290],
        texts[:10] + texts[80:150] + texts[10:80] + texts[150:],
        ["odd", *texts[1:]],
        texts,
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, conv_texts in enumerate(conversations, 2000)
        for turn, text in enumerate(conv_texts)
    ]
    rows += [(3000, None, "user", "echo")] * 100 + generate_branching_rows(1, 30)
    trie = build_trie(
        build_conversation_steps(make_conversations_df(spark, rows)),
        block_turns=200,
        leg_turns=10,
    )
    assert sorted_tuples(
        queries.describe_trie(trie).collect()
    ) == brute_force_trie_nodes(turns_by_conversation(rows))
    assert trie.members.where("conv_id = 2000").distinct().count() == 300 // 10 + 1


def test_supports_token_count_sizes_and_empty_conversations(spark):
    steps = build_conversation_steps(
        make_conversations_df(spark, [(n, 0, "user", "hello") for n in (1, 2, 3)]),
        F.col("count"),
    )
    steps = steps.withColumn("depth", F.expr("IF(conv_id > 1, depth, 0)"))
    nodes = build_trie(steps).nodes.select(
        "depth", "conv_id", "n_convs", "n_ends", "saved_tokens"
    )
    assert sorted_tuples(nodes.collect()) == [(0, 1, 3, 1, 3), (1, 2, 2, 2, 3)]


def test_empty_input_returns_no_nodes(spark):
    assert (
        queries.describe_trie(
            build_trie(build_conversation_steps(make_conversations_df(spark, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 33])
def test_sparse_table_matches_linear_scan(size):
    values = np.random.default_rng(size).integers(0, 4, size)
    sparse_table = SparseTable(values)
    positions = np.arange(size + 1)
    for threshold in range(5):
        left_bounds, right_bounds = (
            sparse_table.reach(positions, np.full(size + 1, threshold), search_left)
            for search_left in (True, False)
        )
        assert left_bounds.tolist() == [
            min(i for i in positions if all(values[i:end] >= threshold))
            for end in positions
        ]
        assert right_bounds.tolist() == [
            max(i for i in positions if all(values[start:i] >= threshold))
            for start in positions
        ]
    starts, ends = np.triu_indices(size + 1, 1)
    assert sparse_table.minimum(starts, ends).tolist() == [
        values[start:end].min() for start, end in zip(starts, ends)
    ]
