import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelftide.llm import queries
from shelftide.llm.encoders import TextEncoder, WordEncoder
from shelftide.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_documents,
    write_token_files,
)
from tests.llm.brute_force import build_token_index
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)

WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sample_documents_match_reference_tokenizer(spark, corpus):
    expected = build_token_index(
        read_sample_rows(corpus, "documents", "doc_id", "text"),
        Tokenizer.from_file(WORD_TOKENIZER_PATH),
        2,
    )
    assert sorted_tuples(queries.token_file_index(spark, corpus).collect()) == expected


@pytest.mark.parametrize(
    "encoder, file, end_id",
    [(WordEncoder, WORD_TOKENIZER_PATH, 2), (TextEncoder, BYTE_TOKENIZER_PATH, 70_000)],
)
def test_edge_case_and_long_texts_round_trip(spark, tmp_path, encoder, file, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        "#a <|endoftext|>x<|endoftext|>",
        generate_text(1, 20_000),
        "last",
    ]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts),
        *[(99, "a repeated row")] * 40,
        (None, "no id"),
    ]
    docs = documents(
        spark, [(*row, "clashes") for row in reversed(rows)], origin=pa.string()
    )
    write_token_files(
        docs, str(tmp_path / "a folder"), encoder(file), end_id, sequence_length=16
    )
    actual = sorted(
        map(tuple, read_token_documents(spark, str(tmp_path / "a folder")).collect()),
        key=lambda r: r[1],
    )
    assert actual == build_token_index(rows, Tokenizer.from_file(file), end_id)


def test_random_access_is_zero_copy_and_only_last_sequence_is_padded(spark, tmp_path):
    text = generate_text(2, 3001)
    write_token_files(
        documents(spark, [(1, text)]),
        str(tmp_path),
        WordEncoder(WORD_TOKENIZER_PATH),
        2,
        sequence_length=7,
    )
    ids = [
        *Tokenizer.from_file(WORD_TOKENIZER_PATH)
        .encode(text, add_special_tokens=False)
        .ids,
        2,
    ]
    token_file = TokenFile(
        str(tmp_path / read_manifest(spark, str(tmp_path)).first().file)
    )

    allocated_bytes = pa.total_allocated_bytes()
    sequence, mask = token_file[700]
    assert pa.total_allocated_bytes() == allocated_bytes and not sequence.flags.owndata
    assert sequence.tolist() == ids[4900:4907] and all(mask.to_pylist())
    padding = -len(ids) % 7
    assert len(token_file) * 7 == len(ids) + padding
    assert (
        np.concatenate([sequence for sequence, _ in token_file]).tolist()
        == ids + [0] * padding
    )
    assert (
        token_file[len(token_file) - 1][1].to_pylist()
        == [True] * (7 - padding) + [False] * padding
    )


def test_ignores_orphaned_shards_and_refuses_to_overwrite_output(spark, tmp_path):
    docs = documents(spark, [(1, "kept")])
    encoder = WordEncoder(WORD_TOKENIZER_PATH)
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"half written")
    write_token_files(docs, str(tmp_path), encoder, 2)
    assert read_token_documents(spark, str(tmp_path)).count() == 1
    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs, str(tmp_path), encoder, 2)


def test_empty_input_returns_no_rows(spark):
    assert queries.export_tokens(documents(spark, [])).collect() == []


def test_word_encoder_matches_text_encoder_despite_cache_eviction():
    rng = random.Random(3)
    fragments = [
        *"aAbs't 1.\n\t\x0b\x1c\x85\u00a0\u2000Σİﬁ😀한\u1100\u1161\u0301\u0323\u0344\u0f73",
        "<|endoftext|>",
    ]
    word_encoder = WordEncoder(WORD_TOKENIZER_PATH, remembered_words=50)
    text_encoder = TextEncoder(WORD_TOKENIZER_PATH)
    for _ in range(40):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)]
        )
        for actual, expected in zip(
            word_encoder.encode(texts), text_encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(BYTE_TOKENIZER_PATH)
