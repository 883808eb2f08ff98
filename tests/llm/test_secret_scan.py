import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.frames import sanitize_text
from shelftide.llm.secret_scan import BASE_RULES, RULES, Rule, find_secrets
from shelftide.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    intersect_postings,
    build_trigram_query,
)
from tests.llm.brute_force import find_base_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    uses_python_workers,
    read_sample_rows,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X7" * 6
EDGE_CASE_SECRET_TEXTS = [
    f'😀 ToKeN" := x; API_KEY\' :  "{HEX}" {ACCESS} {ACCESS[:-1]} {HEX[:-1]}',
    "token=token: abcdefghij",
    "password=1234567 passwd=12345678 apikey\t=abcdefghij",
    f"secret={ACCESS}{ACCESS} İ to\u212aen=abcdefghij ſecret=abcdefghij",
    "token=abcdefgh " * 3000,
    "f" * 300_000,
]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def spans_by_text(df):
    return sorted_tuples(
        (row.text, [tuple(span) for span in row.secrets]) for row in df.collect()
    )


def test_sample_documents_match_brute_force_without_python_workers(spark, corpus):
    result = queries.secret_spans(spark, corpus)
    expected = []
    for doc_id, text in read_sample_rows(corpus, "documents", "doc_id", "text"):
        spans = find_base_secrets(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted_tuples(result.collect()) == expected and any(
        row[1] for row in expected
    )
    assert not uses_python_workers(result)


def test_edge_case_rows_match_brute_force(spark, either_join):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_SECRET_TEXTS, EDGE_CASE_SECRET_TEXTS[0]]
    ids = [None, -1, 63, 64, 2**63 - 1, -(2**63), 63]
    rows = [(ids[i % len(ids)], text, "x", "y") for i, text in enumerate(texts)]
    result = find_secrets(
        documents(spark, rows, secrets=pa.string(), _candidates=pa.string()), BASE_RULES
    )
    assert spans_by_text(result) == sorted_tuples(
        (text, find_base_secrets(text)) for text in texts
    )
    assert sorted(result.columns) == ["_candidates", "doc_id", "secrets", "text"]


def test_assignment_span_covers_full_match_and_min_length_applies_to_value(spark):
    expected = {
        "é Token = 'abcdefgh'": [("assign", 2, 19)],
        "password=abcdefg": [],
        f"secret:{HEX}": [("assign", 0, 39), ("hex", 7, 39)],
    }
    assert spans_by_text(
        find_secrets(documents(spark, enumerate(expected)))
    ) == sorted_tuples(expected.items())


def test_detects_each_secret_format_with_full_index(spark):
    fake_secrets = {
        "private_key": ("", "-----BEGIN EC PRIVATE" + " KEY-----", ""),
        "github": ("", "ghp_" + "Z" * 36, ""),
        "slack": ("", "xoxb-" + "Z" * 12, ""),
        "stripe": ("", "sk_live_" + "Z" * 16, ""),
        "google": ("", "AIza" + "Z" * 35, ""),
        "jwt": ("", "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ", ""),
        "bearer": ("Bearer ", "Z" * 20, ""),
        "url_password": ("ftp://me:", "ZZZZ", "@example.org"),
    }
    docs = documents(spark, enumerate(map("".join, fake_secrets.values())))
    expected = sorted_tuples(
        (prefix + secret + suffix, [(kind, len(prefix), len(prefix + secret))])
        for kind, (prefix, secret, suffix) in fake_secrets.items()
    )
    assert (
        spans_by_text(
            find_secrets(docs, postings=build_postings(docs, sanitize_text()))
        )
        == expected
    )


def test_verifies_only_candidates_unless_rule_has_no_required_trigram(spark):
    docs = documents(
        spark,
        [(0, f"token={HEX}"), (1, "tok ken"), (2, "tok oke ken"), (200, "nothing")],
    )
    query = build_trigram_query(BASE_RULES[0].pattern)
    postings = build_postings(docs, sanitize_text(), query.trigrams())
    assert sorted_tuples(intersect_postings(postings, [query]).collect()) == [
        (0, [0b101])
    ]
    without_postings = find_secrets(
        docs.where("doc_id = 0"), BASE_RULES, postings.limit(0)
    )
    assert [span.kind for span in without_postings.first().secrets] == ["hex"]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_handles_empty_input_and_non_indexable_rules(spark):
    assert find_secrets(documents(spark, []), BASE_RULES).collect() == []
    result = find_secrets(
        documents(spark, [(1, "a 1234")]), [Rule("pin", r"\p{Digit}{4}")]
    )
    assert spans_by_text(result) == [("a 1234", [("pin", 2, 6)])]


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("Abcd", {"abc", "bcd"}),
        ("ab[cd]", {"abc", "abd"}),
        ("abc.*(def)+x?", {"abc", "def"}),
        ("abc|de", set()),
        ("(abc)*", set()),
        ("a[^b]c", set()),
        ("abc[a-c&&b]", set()),
    ],
)
def test_extracts_trigrams_from_regex(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == trigrams


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(5)

    def generate_regex(depth):
        atoms = ["a", "b", "C", "ab", "abc", "[ab]", "[a-c]", "[^a]", ".", "(?=a)a"]
        groups = (
            [
                f"(?:{generate_regex(0)}|{generate_regex(0)})",
                f"(?i:{generate_regex(0)})",
            ]
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{1,2}", "{2,5}"]
        return "".join(
            rng.choice(atoms + groups) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("aabbcCA", k=9)) for _ in range(300)]
    excluded_count = 0
    for pattern in (generate_regex(1) for _ in range(400)):
        query = build_trigram_query(pattern)
        excluded = [text for text in texts if not matches_query(text, query)]
        assert not any(re.search(pattern, text) for text in excluded), pattern
        excluded_count += len(excluded)
    assert excluded_count > 20_000
