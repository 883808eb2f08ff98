import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelftide.llm import queries
from shelftide.sources.scratch import materialize
from tests.llm.brute_force import build_token_index
from tests.llm.samples import documents, sorted_tuples, generate_text, table

LETTERS = {"aa": "abcdefg", "bb": "hijklmn"}
LEAKED_TEXT = generate_text(999, 12, LETTERS["aa"], 300)


def generate_language_text(seed, num_words, language="aa"):
    return generate_text(seed, num_words, LETTERS[language], 300)


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, [(1, LEAKED_TEXT)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus_df(spark, rows):
    rows = [(*row, "mine") for row in rows]
    return documents(
        spark, rows, lang=pa.string(), source=pa.string(), rejected=pa.string()
    )


def test_each_stage_drops_only_the_expected_rows(spark, folder):
    clean = [
        (n, generate_language_text(n, 80, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [
        (60, generate_language_text(60, 150_000), None, None),
        (None, generate_language_text(61, 80), "aa", "s0"),
    ]
    unknown_language = [
        (100, None, "aa", "s0"),
        (101, "", "aa", "s0"),
        (102, "12 + 34", "aa", "s0"),
        (103, "zzz", None, "s0"),
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, clean[60][1] + " edited", "aa", "s1"),
        clean[1],
    ]
    contaminated = [
        (
            300,
            f"{generate_language_text(300, 50)} {LEAKED_TEXT.upper()} {generate_language_text(301, 50)}",
            "aa",
            "s0",
        )
    ]

    docs, stage_outputs = (
        make_corpus_df(spark, clean + unknown_language + duplicates + contaminated),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(
            sorted_tuples(row[:4] for row in docs.where("rejected = 'mine'").collect())
        )
    assert stage_outputs[:3] == [
        sorted_tuples(clean + duplicates + contaminated),
        sorted_tuples(clean + contaminated),
        sorted_tuples(clean),
    ]
    assert set(stage_outputs[3]) <= set(clean) and len(stage_outputs[3]) > len(clean)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    index_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    expected = build_token_index([row[:2] for row in stage_outputs[3]], tokenizer, 2)
    assert sorted_tuples(index_df.drop("start").collect()) == sorted_tuples(
        (row[0], *row[2:]) for row in expected
    )


def test_language_filter_keeps_texts_when_corpus_is_unlabeled(spark, folder, caplog):
    docs = make_corpus_df(
        spark,
        [(1, "some words", None, None), (2, "123", None, None), (3, None, None, None)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_clear_languages(spark, docs, folder).collect()
    ] == [1]
    assert "none is dropped for its language" in caplog.text


def test_run_writes_token_files_and_leaves_no_text_in_scratch(
    spark, data_dir, tmp_path, new_scratch_entries
):
    index = (
        corpus_pipeline.run(spark, str(data_dir / "sf0.001"), str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    assert [row.start for row in index[1:]] == [
        row.start + row.n_tokens for row in index[:-1]
    ]
    duplicate_count = len(index) - len({row.doc_id for row in index})
    assert (
        duplicate_count
        > 50
        > 10
        * sum(
            previous.doc_id == current.doc_id for previous, current in pairwise(index)
        )
    )
    assert len(index) > 200 and list((tmp_path / "tokens").glob("*.arrow"))
    scratch_files = [
        file for entry in new_scratch_entries() for file in entry.rglob("*.parquet")
    ]
    assert not any("text" in pq.read_schema(file).names for file in scratch_files)


def test_empty_corpus_runs_through_all_stages(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
