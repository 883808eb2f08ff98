import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelftide.llm import queries
from shelftide.llm.byte_encoders import ByteLevelEncoder
from shelftide.llm.packing import (
    split_into_pieces,
    build_packed_sequences,
    assign_to_sequences,
    plan_placements,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    read_sample_rows,
    table,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER_FILE)


def brute_force_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    pieces = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def brute_force_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return sorted per-sequence token counts."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


def test_sample_document_packing_matches_brute_force(spark, corpus):
    expected = brute_force_pieces(
        read_sample_rows(corpus, "documents", "doc_id", "text"), 2048
    )
    rows = queries.packing_plan(spark, corpus).collect()
    assert sorted_tuples(row[:5] for row in rows) == sorted_tuples(
        (*piece[:4], crc32(piece[4])) for piece in expected
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == brute_force_loads([row.length for row in rows], 2048)


def test_edge_case_long_and_duplicate_rows_round_trip(spark, either_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n <|endoftext|> b",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(1, 8000),
        *["same text"] * 40,
    ]
    docs = [(i // 2 or None, text) for i, text in enumerate(texts)]
    input_df = documents(
        spark,
        [(*doc, "x", "y") for doc in docs],
        length=pa.string(),
        offset=pa.string(),
    )
    assigned_df = assign_to_sequences(
        split_into_pieces(
            input_df, ByteLevelEncoder(TOKENIZER_PATH, remembered_words=50), 0, 16
        ),
        16,
    )
    rows = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in build_packed_sequences(assigned_df).collect()
    }
    assert sorted_tuples(row[:5] for row in rows) == sorted_tuples(
        brute_force_pieces(docs, 16)
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == brute_force_loads([row.length for row in rows], 16)
    assert loads == sorted(sum(sequence.lengths) for sequence in sequences.values())
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_batched_placement_matches_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 7, 16, 100])
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=12), k=rng.randrange(150)
        )
        placements = [
            (
                step.first_sequence + i // step.each,
                step.offset + i % step.each * step.length,
                step.length,
            )
            for step in plan_placements(Counter(lengths), capacity)
            for i in range(step.end_rank - step.first_rank)
        ]
        assert get_contiguous_loads(placements) == brute_force_loads(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 100) for length in range(1, 2049)}
    plan = plan_placements(histogram, 2048)
    assert len(plan) < 4096**1.5 and sum(
        step.end_rank - step.first_rank for step in plan
    ) == sum(histogram.values())


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert (
        assign_to_sequences(
            split_into_pieces(
                documents(spark, []), ByteLevelEncoder(TOKENIZER_PATH), 0, 16
            ),
            16,
        ).collect()
        == []
    )
    pieces = table(
        spark,
        [(1, 0, 17), (2, 0, None)],
        doc_id=pa.int64(),
        piece=pa.int32(),
        length=pa.int64(),
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_to_sequences(pieces, 16)
