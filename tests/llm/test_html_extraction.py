import random
import re
from functools import cache
from html import unescape

import pyarrow as pa
import pytest

from shelftide.llm import html_extraction, queries
from shelftide.llm.html_extraction import (
    TokenFeatures,
    TokenWeights,
    best_stretch,
    extract_main_text,
    label_by_landmarks,
    learn_token_weights,
    extract_page_text,
)
from tests.llm.samples import sorted_tuples, generate_text, read_sample_rows, table

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
ASIDE = generate_text(3, 25)
ARTICLE = f"Title\n\n{FIRST}\n\n{SECOND}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)

# Synthetic HTML pages mapped to their expected main text.
PAGES = {
    None: "",
    "": "",
    "just words": "just words",
    f"<nav>{MENU}</nav><footer>{ASIDE}</footer>": "",
    "<p>a &amp;lt; b &#x1F600;&nbsp;c\n\t d<b>e</b><br>f<br> <br>g < h": "a &lt; b 😀 c de f\n\ng < h",
    "<title>t</title><SCRIPT>a='</p>'</Script ><!-- <p>no --><p title='a>b'>yes<style>p{}</style><p": "yes",
    (
        f"<header><h1>Site</h1>{MENU}</header><div id=cookie-bar><p>{ASIDE}</div>"
        f"<main><article><header><h1>Title</h1></header><p>{FIRST}<div class='box ad'>{ASIDE}</div>"
        f"<ul><li>One<li>Two</ul><table><tr><td>A<td>B</table><form>{ASIDE}</form><p hidden>{ASIDE}<p>End.</article>"
        f"<section><p>{ASIDE}</section></main>"
    ): f"Title\n\n{FIRST}\n\nOne\n\nTwo\n\nA\n\nB\n\nEnd.",
    (
        f"<div class=has-sidebar><div>{MENU}</div><div><h2>Title</h2><p>{FIRST} <a href=x>link</a></p>"
        f"<aside>{ASIDE}</aside><p>{SECOND} <a href=x>link</a></p></div>"
        f"<div class=comments><article><p>{ASIDE}</article></div><div>{MENU}<div>© Someone</div></div></div>"
    ): f"Title\n\n{FIRST} link\n\n{SECOND} link",
    (
        f"<div class=a><p>{ASIDE}</p></div><div class=b>{MENU}</div>"
        f"<div class=c><div class=d><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End.</div><div class=e><p>{ASIDE}</div></div>"
        f"<div class=f><h3>3 remarks</h3>{f'<div><b>Name</b><p>{ASIDE}</div>' * 3}</div><div>{ASIDE}</div>"
    ): f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd.",
    f"<table><tr><td>{MENU}<td>{FIRST}<br><br>{SECOND}<td>{ASIDE}</table>": f"{FIRST}\n\n{SECOND}",
    f"{MENU}<div>{f'<div>{SECOND}</div>' * 3}</div><div><p>{ASIDE}</div>": "\n\n".join(
        [SECOND] * 3
    ),
    f"<div><p>{ASIDE}</div>"
    + f"<section>{f'<p>{FIRST}' * 3}</section>" * 2: "\n\n".join([FIRST] * 6),
    **{
        f"<nav>{MENU}</nav>{opening}<h1>Title</h1><p>{FIRST}<p>{SECOND}{closing}<footer>{ASIDE}</footer>": ARTICLE
        for opening, closing in [
            ("<article class='post tag-social-media'>", "</article>"),
            ("<article class=category-cookies>", "</article>"),
            ("<div class=content-sidebar-wrap>", f"<aside>{ASIDE}</aside></div>"),
            (
                "<div class=sidebar-wrap><div>",
                f"</div><div class=sidebar>{ASIDE * 9}</div></div>",
            ),
            ("<form>", "<button>Send</button></form>"),
            (
                f"<form><div>{MENU}</div><article>",
                f"</article><div id=comments><p>{ASIDE * 9}</div></form>",
            ),
            ("<article>Read this next</article><main>", "</main>"),
            ("<main>", "<article><p>Read this next</article></main>"),
        ]
    },
    (
        f"<article><p>{FIRST}<section id=related-work><p>{SECOND}</section>"
        "<pre>x = 1 <span class='token comment'># one</span></pre></article>"
    ): f"{FIRST}\n\n{SECOND}\n\nx = 1 # one",
    f"<p>a &#{'9' * 5000}; &#{'0' * 5000}98;": "a \ufffd b",
    "<article>" + "<div>" * 20_000 + "<p>deep" * 20_000: "\n\n".join(["deep"] * 20_000),
}


def make_pages_df(spark, html_pages):
    return table(
        spark, [(html, 7) for html in html_pages], html=pa.string(), text=pa.int64()
    )


def extract_expected_article(html):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
    return "\n\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


def strip_semantic_tags(html):
    return re.sub(
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav)\b[^>]*>",
        r"<\1div>",
        html,
    )


def test_extracts_exact_article_text_from_sample_pages(spark, corpus):
    expected = []
    for page_id, url, html in read_sample_rows(
        corpus, "pages", "page_id", "url", "html"
    ):
        text = extract_expected_article(html)
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(queries.page_texts(spark, corpus).collect()) == expected


def test_extracts_articles_from_held_out_pages_without_semantic_tags(spark, corpus):
    html_pages = sorted({html for (html,) in read_sample_rows(corpus, "pages", "html")})
    weights = learn_token_weights(
        label_by_landmarks(make_pages_df(spark, html_pages[::2]))
    )
    expected = {
        strip_semantic_tags(html): extract_expected_article(html)
        for html in html_pages[1::2]
    }
    assert (
        dict(extract_main_text(make_pages_df(spark, expected), weights).collect())
        == expected
    )


@pytest.mark.parametrize("teacher", ["sample", "themselves"])
def test_handles_varied_layouts_malformed_html_and_duplicate_rows(
    spark, corpus, teacher
):
    pages_df = make_pages_df(spark, [*PAGES, *PAGES])
    train_dfs = {
        "sample": queries.read_table(spark, corpus, "pages"),
        "themselves": pages_df,
    }
    weights = learn_token_weights(
        label_by_landmarks(train_dfs[teacher].where("length(html) < 50000"))
    )
    assert sorted_tuples(
        extract_main_text(pages_df, weights).collect()
    ) == sorted_tuples([*PAGES.items()] * 2)


def test_pages_with_semantic_tags_require_trained_weights_and_max_subarray_scan(
    spark, corpus, monkeypatch
):
    def compute_accuracy(weights):
        return sum(
            extract_page_text(html, cache(weights.of)) == extract_expected_article(html)
            for html in html_pages
        ) / len(html_pages)

    html_pages = [html for (html,) in read_sample_rows(corpus, "pages", "html")]
    trained_weights = learn_token_weights(
        label_by_landmarks(make_pages_df(spark, html_pages))
    )
    assert (
        compute_accuracy(trained_weights) == 1
        and compute_accuracy(TokenWeights()) < 0.1
    )
    monkeypatch.setattr(
        html_extraction, "best_stretch", lambda scores: (0, len(scores))
    )
    assert compute_accuracy(trained_weights) == 0


def test_training_labels_determine_extracted_content(spark):
    def make_page_sections(seed):
        return (
            f"<div><pre>{generate_text(seed, 12)}</pre></div>",
            f"<table><tr><td>{generate_text(seed + 1, 20)}</td></tr></table>",
        )

    def train_weights(section):
        rows = [
            (a + b, *[(0, len(a)), (len(a), len(a + b))][section])
            for a, b in map(make_page_sections, range(60))
        ]
        column_types = {
            "html": pa.string(),
            "content_start": pa.int64(),
            "content_end": pa.int64(),
        }
        return learn_token_weights(table(spark, [*rows, (None, 0, 1)], **column_types))

    held_out_df = make_pages_df(spark, ["".join(make_page_sections(100))])
    texts = [
        extract_main_text(held_out_df, train_weights(section)).first().text
        for section in (0, 1)
    ]
    assert texts == [generate_text(100, 12), generate_text(101, 20)]


def test_words_always_score_positive_and_tags_negative():
    for counts in [(0, 10**9), (10**9, 10**9)]:
        weights = TokenWeights(
            {TokenFeatures(is_word, "p", "core"): counts for is_word in (True, False)}
        )
        assert (
            weights.of(TokenFeatures(False, "p", "core"))
            < 0
            < weights.of(TokenFeatures(True, "p", "core"))
        )


def test_scan_finds_max_subarray_and_prefers_first_on_ties():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        max_sum = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[slice(*best_stretch(scores))]) == max_sum
    assert best_stretch([2, -9, 2]) == (0, 1)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, []), TokenWeights()).collect() == []
