from collections import Counter

import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.mixing import Recipe, mix_sources, plan_mix, compute_source_targets
from tests.llm.brute_force import compute_mix_targets, split_on_whitespace
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    uses_python_workers,
    get_shuffled_columns,
)


def make_docs_with_source(spark, rows):
    return documents(
        spark, [(*row, "x") for row in rows], source=pa.string(), size=pa.string()
    )


def test_mix_approximates_source_targets_and_is_deterministic(spark, either_join):
    rows = [
        (n, "word " * (1 + n % 7), "hot" if n % 3 else f"small {n % 4}")
        for n in range(9000)
    ]
    docs = make_docs_with_source(spark, rows)
    plan_rows = plan_mix(docs, queries.MIX_CONFIG).collect()
    sampled_sizes = Counter()
    for row in plan_rows:
        sampled_sizes[row.source] += row.size * row.copies
        assert abs(row.copies - row.target / row.source_size) < 1
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in plan_rows}, rel=0.03
    )
    mixed_df = mix_sources(docs.repartition(5), queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan_rows}
    )


def test_edge_case_targets_match_brute_force(spark, either_path):
    sources = [None, "", "a", "B", "é", "\uffff", "😀", *(f"s{n}" for n in range(40))]
    rows = [
        (n % 5 or None, "w " * (n * n % 97), source)
        for n, source in enumerate(sources, 1)
    ]
    rows += [
        (1, text, "odd") for text in [*EDGE_CASE_TEXTS, generate_text(1, 900)] * 2
    ] + [(2, None, "silent")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    plan_rows = plan_mix(
        make_docs_with_source(spark, rows), queries.MIX_CONFIG
    ).collect()
    assert sorted_tuples(
        (r.text, r.size, r.source_size) for r in plan_rows
    ) == sorted_tuples(
        (text, len(split_on_whitespace(text)), sizes[source])
        for _, text, source in rows
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        compute_mix_targets(sizes, [5, 2, 1], 1.5, 2)
    )
    assert {row.copies for row in plan_rows} <= {0, 1, 2}


def test_targets_use_named_weights_and_are_capped_by_max_repeats(spark):
    docs = make_docs_with_source(
        spark, [(1, "a b", "x"), (2, "c d e f", None), (3, "g h i j", "unnamed")]
    )

    def get_targets(budget):
        config = Recipe({"x": 1, None: 1}, budget, max_repeats=3)
        return {
            row.source: row.target
            for row in compute_source_targets(docs, config).collect()
        }

    assert get_targets(1.4) == {"x": 6, None: 8, "unnamed": 0}
    assert get_targets(9) == {"x": 6, None: 12, "unnamed": 0}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(make_docs_with_source(spark, []), queries.MIX_CONFIG).collect()
        == []
    )


def test_mix_does_not_use_python_workers(spark, corpus):
    assert not uses_python_workers(queries.source_mix(spark, corpus))


def test_mix_plan_does_not_shuffle_text(spark, corpus, either_join):
    shuffled_columns = get_shuffled_columns(queries.source_mix(spark, corpus))
    assert "text" not in shuffled_columns and ("size" in shuffled_columns) == (
        either_join == "shuffle"
    )


def test_long_text_is_counted_and_upsampled_without_truncation(spark):
    text = "word\t" * 1_000_000
    docs = documents(spark, [(1, text, "a")], source=pa.string())
    config = Recipe([1], budget=2)
    assert plan_mix(docs, config).first()["size"] == 1_000_000
    assert [row.text == text for row in mix_sources(docs, config).collect()] == [
        True,
        True,
    ]
