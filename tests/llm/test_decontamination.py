import random
from hashlib import sha256

import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from shelftide.llm.frames import BROADCAST_BYTES
from tests.llm.brute_force import benchmark_windows, find_contamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    uses_python_workers,
    get_shuffled_columns,
    read_sample_rows,
    table,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def test_sample_documents_match_brute_force_without_python_workers(spark, corpus):
    windows = benchmark_windows(
        read_sample_rows(corpus, "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, text in read_sample_rows(corpus, "documents", "doc_id", "text"):
        n_words, hit_positions, item_ids = find_contamination(text, windows)
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                sha256(",".join(item_ids).encode()).hexdigest(),
                bool(hit_positions),
            )
        )
    overlap_df = queries.benchmark_overlap(spark, corpus)
    assert sorted_tuples(overlap_df.collect()) == expected and any(
        row[-1] for row in expected
    )
    assert not uses_python_workers(overlap_df)


def test_edge_cases_match_brute_force(spark, either_join):
    passage = generate_text(1, 14)
    items = [
        (10, passage),
        (9, passage),
        (9, "two, words!"),
        (None, "É"),
        (3, None),
        (4, "..."),
        (5, "x " * 12),
    ]
    nine_words = " ".join(passage.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper().replace(" ", "_\n"),
        nine_words,
        "é",
        "x " * 30_000 + passage,
        *[passage] * 2,
    ]
    rows = [(i % 4 or None, text, "x", "y") for i, text in enumerate(texts)]
    marked_df = mark_contamination(
        documents(spark, rows, items=pa.string(), _hits=pa.string()),
        make_benchmark_df(spark, items),
    )
    windows = benchmark_windows(items, 10)
    actual = marked_df.select(
        "doc_id", "text", "_hits", "n_words", "hit_words", "items"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, text, "y", *find_contamination(text, windows))
        for doc_id, text, *_ in rows
    )


@pytest.fixture(params=[32 << 20, 1000], ids=["own_slots", "shared_slots"])
def either_hash_set(request, spark):
    spark.conf.set(BROADCAST_BYTES, str(request.param))
    yield
    spark.conf.unset(BROADCAST_BYTES)


def test_variable_length_items_with_shared_prefixes_match_brute_force(
    spark, either_hash_set
):
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("abcd", k=3 + n % 11))) for n in range(66)]
    items += [(100 + n, " ".join(text.split()[:4])) for n, text in items[:11]]
    texts = [" ".join(rng.choices("abcd", k=n)) for n in range(60)]
    texts += [f"e {text[:end]}" for _, text in items for end in (None, -2)]
    marked_df = mark_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    windows = benchmark_windows(items, 10)
    assert sorted_tuples(marked_df.collect()) == [
        (n, text, *find_contamination(text, windows)) for n, text in enumerate(texts)
    ]


def test_removes_contaminated_documents_or_spans(spark, either_join):
    docs_df = documents(
        spark, [(1, " Keep this. A b; C! and this, a b c"), (2, "a b d"), (3, None)]
    )
    benchmark_df = make_benchmark_df(spark, [(1, "z a b c")])
    assert sorted_tuples(
        drop_contaminated(docs_df, benchmark_df, window=3).collect()
    ) == [(2, "a b d"), (3, None)]
    cleaned_df = cut_contaminated_spans(docs_df, benchmark_df, window=3)
    assert sorted_tuples(cleaned_df.collect()) == [
        (1, " Keep this. and this, "),
        (2, "a b d"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = mark_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert sorted_tuples(result_df.collect()) == [(1, "a", 1, [], [])]


def test_overlap_metrics_do_not_shuffle_text_column(spark, corpus, either_join):
    shuffled_columns = get_shuffled_columns(queries.benchmark_overlap(spark, corpus))
    assert "text" not in shuffled_columns and ("n_words" in shuffled_columns) == (
        either_join == "shuffle"
    )
