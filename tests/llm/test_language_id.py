import pyarrow as pa
import pytest
import zstandard

from shelftide.llm import queries
from shelftide.llm.language_id import identify_language, learn_dictionaries
from tests.llm.brute_force import fold
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)

LETTERS = {"aa": "abcdefg", "bb": "defghij", "cy": "абвгдеж"}


def generate_language_text(seed, num_words, language):
    return generate_text(seed, num_words, LETTERS[language], vocabulary=500)


def make_labelled_docs(spark, rows):
    return documents(
        spark, [(*row, "x") for row in rows], lang=pa.string(), margin=pa.string()
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_language_text(n, 60, language), language)
        for n in range(40)
        for language in LETTERS
    ]
    rows += [*rows[:5], (1, "unlabelled", None), (2, "123", "zz"), (3, None, "zz")]
    return learn_dictionaries(make_labelled_docs(spark, rows))


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels = dict(read_sample_rows(corpus, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: fold(doc_id, 3) == 1 for doc_id in labels
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) >= 0.97 * len(held_out)


def test_prediction_uses_full_text_and_ignores_label(spark, dictionaries):
    texts = [
        generate_language_text(100, 30, "cy").upper(),
        generate_language_text(101, 3000, "aa")
        + " "
        + generate_language_text(102, 60_000, "bb"),
    ]
    predictions_df = identify_language(
        make_labelled_docs(spark, [(n, text, "aa") for n, text in enumerate(texts)]),
        dictionaries,
    )
    assert sorted_tuples(
        predictions_df.select("doc_id", "lang_pred", "rejected").collect()
    ) == [(0, "cy", False), (1, "bb", False)]


def test_dictionary_contains_untruncated_sampled_texts(spark):
    texts = [generate_language_text(n, 30_000, "aa") for n in range(5)]
    [content] = learn_dictionaries(
        make_labelled_docs(spark, [(1, text, "aa") for text in texts]), sample_texts=3
    ).values()
    assert sum(text.encode() in content for text in texts) == 3


def test_language_and_margin_match_reference_compressed_sizes(spark, dictionaries):
    def predict_reference(text, level):
        sizes = []
        for language, content in dictionaries.items():
            zstd_dict = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(
                level=level, dict_data=zstd_dict, write_content_size=False
            )
            sizes.append((len(compressor.compress(f" {text} ".encode())), language))
        (best_size, language), (second_best_size, _), _ = sorted(sizes)
        return language, 1 - best_size / second_best_size

    texts = [
        f"{generate_language_text(n + 100, n, 'aa')} {generate_language_text(n + 200, 60 - n, 'bb')}"
        for n in range(1, 60, 2)
    ]
    expected = [
        (
            fast_result
            if (fast_result := predict_reference(text, 5))[1] >= 0.08
            else predict_reference(text, 13)
        )
        for text in texts
    ]
    rows = (
        identify_language(documents(spark, enumerate(texts)), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.margin) for row in rows] == expected
    assert [row.rejected for row in rows] == [margin < 0.02 for _, margin in expected]


def test_texts_without_letters_are_undetermined_and_low_margins_are_rejected(
    spark, dictionaries
):
    assert dictionaries.keys() == LETTERS.keys()
    rows = identify_language(
        make_labelled_docs(spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2]),
        dictionaries,
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.rejected and 0 <= row.margin < 0.02


def test_ties_break_alphabetically_and_single_language_must_beat_no_dictionary_baseline(
    spark, dictionaries
):
    docs_df = documents(
        spark,
        [
            (1, generate_language_text(100, 50, "aa")),
            (2, generate_language_text(100, 50, "cy")),
        ],
    )

    def predictions(**known):
        return [
            (row.lang_pred, row.rejected)
            for row in identify_language(docs_df, known).orderBy("doc_id").collect()
        ]

    assert predictions(y=dictionaries["aa"], x=dictionaries["aa"]) == [
        ("x", True),
        ("x", True),
    ]
    assert predictions(aa=dictionaries["aa"]) == [("aa", False), ("aa", True)]
    assert predictions() == [("und", True), ("und", True)]


def test_handles_empty_input_and_rejects_too_many_languages(spark, dictionaries):
    assert learn_dictionaries(make_labelled_docs(spark, [])) == {}
    assert (
        identify_language(make_labelled_docs(spark, []), dictionaries).collect() == []
    )
    with pytest.raises(ValueError, match="max_languages"):
        learn_dictionaries(
            make_labelled_docs(spark, [(n, "text", str(n)) for n in range(3)]),
            max_languages=2,
        )
