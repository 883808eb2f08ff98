import random

import numpy as np
import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.gray_index import GrayIndex, gray_rank
from shelftide.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    cluster_by_simhash,
)
from tests.llm.brute_force import hamming_pairs, simhash, min_reachable_ids
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    get_shuffled_columns,
    read_sample_rows,
    table,
)


def brute_force_dedup(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    return sorted_tuples(
        zip(ids, fingerprints, min_reachable_ids(ids, hamming_pairs(fingerprints, 3)))
    )


def generate_similar_codes(seed):
    """Generate random 64-bit codes, variants with a few bits flipped, and one dense cluster."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for base_codes, max_flips in [(codes, 5)] * 700 + [(codes[2:3], 3)] * 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_flips))
        codes.append(rng.choice(base_codes) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(codes))


def test_sample_documents_match_brute_force(spark, corpus):
    expected = brute_force_dedup(
        read_sample_rows(corpus, "documents", "doc_id", "text")
    )
    assert sorted_tuples(queries.simhash_duplicates(spark, corpus).collect()) == [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]


def test_edge_case_rows_and_long_near_duplicates_match_brute_force(spark):
    long_text = generate_text(1, 70_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ONE", long_text, long_text + " more"])]
    rows += [(None, "one"), (None, "alone"), (4, "one"), (3, "one")]
    actual = cluster_by_simhash(
        documents(spark, [(*row, "x") for row in rows], node=pa.string())
    ).collect()
    assert sorted_tuples(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_cluster(spark, either_join):
    text = generate_text(2, 3000)
    expected = [(3, text), (7, None), (3, "other words"), (None, "alone")]
    rows = [(5, text + " x"), (3, text), (None, text), (8, ""), *expected]
    deduped_df = drop_near_duplicates(
        documents(spark, [(*row, "x") for row in rows], _identity=pa.string())
    )
    assert deduped_df.columns == ["doc_id", "text", "_identity"]
    assert sorted_tuples(row[:2] for row in deduped_df.collect()) == sorted_tuples(
        expected
    )


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark, tmp_path):
    documents(
        spark, [(doc_id, generate_text(doc_id % 5, 50)) for doc_id in range(8)]
    ).write.parquet(str(tmp_path / "docs"))
    deduped_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert "text" not in get_shuffled_columns(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_by_simhash(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("most", [3, 4])
def test_connected_components_across_shards_match_brute_force(spark, most):
    codes = generate_similar_codes(most)
    nodes = table(
        spark,
        [(int(code),) for code in np.array(codes, np.uint64).view(np.int64)],
        node=pa.int64(),
    )
    links = [
        [codes.index(endpoint % 2**64) for endpoint in link]
        for link in find_hamming_links(nodes, most, 200).collect()
    ]
    assert min_reachable_ids(codes, links) == min_reachable_ids(
        codes, hamming_pairs(codes, most)
    )


def test_index_finds_exactly_the_codes_within_hamming_distance():
    codes = np.array(generate_similar_codes(1), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    pairs = [
        pair
        for probes, leaves in GrayIndex(codes).search(codes, 3, 3)
        for pair in zip(probes, leaves)
    ]
    assert sorted((a, b) for a, b in pairs if a < b) == hamming_pairs(codes.tolist(), 3)


def test_neighbors_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}
