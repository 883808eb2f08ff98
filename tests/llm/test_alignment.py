import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelftide.llm import queries
from shelftide.llm.alignment import align_tokens
from shelftide.llm.byte_encoders import ByteLevelEncoder, SentencePieceEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)

TOKENIZER_A_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER_FILE
)
TOKENIZER_B_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], queries.PIECE_TOKENIZER_FILE
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ",
    "a <|endoftext|> <s> <unk> <0x41>",
    "not ▁ spelled back",
    "x" * 3000,
    "a   b  \n c",
]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_A_PATH)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_B_PATH)


def brute_force_alignment(text):
    """Return both tokenizers' token IDs, the links and the group ends by mapping each byte to its token pair."""
    tokenizer_a, tokenizer_b = libraries()
    if not text or tokenizer_b.decode(tokenizer_b.encode(text)) != text:
        return [], [], [], []
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_sizes = [len(tokenizer_a.id_to_token(id_)) for id_ in a_ids]
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(id_)
            else len(tokenizer_b.id_to_piece(id_).replace("▁", " ").encode())
        )
        for id_ in b_ids
    ]
    byte_to_token = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    adjacent_links = pairwise([*links, (len(a_ids), len(b_ids))])
    return (
        a_ids,
        b_ids,
        links,
        [
            curr
            for prev, curr in adjacent_links
            if prev[0] != curr[0] and prev[1] != curr[1]
        ],
    )


def brute_force_agreement(docs):
    alignments = [brute_force_alignment(text) for _, text in docs]
    pair_counts = Counter(
        (a[i], b[j]) for a, b, links, _ in alignments for i, j in links
    )
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = []
    for (doc_id, _), (a, b, links, group_ends) in zip(docs, alignments):
        groups = [
            (a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *group_ends])
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        link_counts = [(pair_counts[a[i], b[j]], max_counts[b[j]]) for i, j in links]
        metrics = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        digest = serialized and sha256(serialized.encode()).hexdigest()
        rows.append((doc_id, len(a), len(b), len(groups), len(links), *metrics, digest))
    return sorted_tuples(rows)


@pytest.fixture(scope="module")
def encoders():
    return ByteLevelEncoder(
        TOKENIZER_A_PATH, plain_specials=True, remembered_words=100
    ), SentencePieceEncoder(TOKENIZER_B_PATH, 100)


def test_sample_documents_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    expected = brute_force_agreement(
        read_sample_rows(input_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted_tuples(queries.tokenizer_agreement(spark, input_dir).collect())
        == expected
    )


def test_handles_edge_cases_long_texts_duplicates_and_ties(
    spark, tmp_path, either_join
):
    docs = [
        (i // 2 or None, text)
        for i, text in enumerate([*TEXTS, *TEXTS[:5], generate_text(1, 50_000)])
    ]
    docs_df = documents(
        spark, [(*doc, "x", "y") for doc in docs], pairs=pa.string(), n_best=pa.string()
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_tuples(
        queries.tokenizer_agreement(spark, str(tmp_path)).collect()
    ) == brute_force_agreement(docs)


def test_align_tokens_returns_all_links_and_groups_in_order(spark, encoders):
    for row in align_tokens(documents(spark, enumerate(TEXTS)), *encoders).collect():
        links = list(zip(row.a_links, row.b_links))
        group_ends = list(zip(row.a_group_ends, row.b_group_ends))
        assert (row.a_ids, row.b_ids, links, group_ends) == brute_force_alignment(
            TEXTS[row.doc_id]
        )


def test_per_word_encoding_matches_full_text_encoding(encoders):
    rng, (tokenizer_a, tokenizer_b) = random.Random(1), libraries()
    fragments = [
        *"    \n\t\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000’é日.1",
        "the",
        "'s",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(100)
        ]
        prefixed_texts = [f" {text}" for text in texts]
        reference_ids = [
            encoding.ids
            for encoding in tokenizer_a.encode_batch(
                prefixed_texts, add_special_tokens=False
            )
        ], tokenizer_b.encode(texts)
        for encoder, expected in zip(encoders, reference_ids):
            ids, counts = encoder.encode(pa.array(prefixed_texts))
            assert (ids.tolist(), counts.tolist()) == (
                sum(expected, []),
                list(map(len, expected)),
            )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, tmp_path, docs):
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_tuples(
        queries.tokenizer_agreement(spark, str(tmp_path)).collect()
    ) == brute_force_agreement(docs)
