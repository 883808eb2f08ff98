"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Spark uses labelled pages to estimate the probability that a word or tag with
given features is part of the main content. A word scores that probability, which is positive, and a
tag scores its logarithm, which is negative. A linear scan then finds the span with the highest sum.

A token's features are its name (the tag name, or for a word the enclosing link or block), its place
and its cue. On a page with an article or main landmark, the place is inside or outside that landmark.
On any other page it is the core, where the text is densest, or the margin. The cue is the type of
boilerplate, such as a menu or an advert, indicated by the surrounding markup. The weights of all
features are learned, and no text is filtered out before the scan.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.llm.frames import hash_sample, sanitize_text, expand_struct
from shelftide.llm.markup import HINTED, PLAIN, Page, parse_page

# Smoothing pseudo-count: the backoff estimate from coarser features counts as this many labelled tokens.
_BACKOFF_TOKENS = 20
# Even within an article, about half of all links are lists of other pages rather than content.
_LINK_DENSITY_THRESHOLD = 0.5
# Floor on a tag's probability, so that no single tag's penalty outweighs a sentence.
_MIN_TAG_SHARE = 0.01
_CENTRAL_POSITIONS = ("inside", "core")
_REGION_TYPE = pa.struct({"content_start": pa.int64(), "content_end": pa.int64()})


class TokenFeatures(NamedTuple):
    """The features that determine a token's score."""

    is_word: bool
    name: str
    place: str
    cue: str = PLAIN

    @property
    def is_furniture(self) -> bool:
        """Whether the surrounding markup identifies the token as boilerplate."""
        return self.cue not in (PLAIN, HINTED)


@dataclass(frozen=True)
class TokenWeights:
    """The (content, total) token counts for each combination of features."""

    counts: dict[TokenFeatures, tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: TokenFeatures) -> float:
        """Return the score of one word or tag. With no counts, extraction depends only on word-to-tag density.

        Rare feature combinations back off to the probability of their place or their cue, whichever is lower.
        """
        place_prob = self._share(0.5, lambda other: other.place == kind.place)
        cue_prob = (
            self._share(0.5, lambda other: other.is_furniture)
            if kind.is_furniture
            else 1
        )
        prob = self._share(
            min(place_prob, cue_prob),
            lambda other: (other.place, other.cue) == (kind.place, kind.cue),
        )
        prob = self._share(
            prob * (_LINK_DENSITY_THRESHOLD if kind.name == "a" else 1),
            lambda other: other == kind,
        )
        return prob if kind.is_word else log(min(max(prob, _MIN_TAG_SHARE), 1 - 1e-6))

    def _share(self, prior: float, predicate: Callable[[TokenFeatures], bool]) -> float:
        matching_counts = [
            counts for features, counts in self.counts.items() if predicate(features)
        ]
        content_count, total_count = map(
            sum, zip((_BACKOFF_TOKENS * prior, _BACKOFF_TOKENS), *matching_counts)
        )
        return content_count / total_count


def label_by_landmarks(pages: DataFrame, sample_pages: int = 5000) -> DataFrame:
    """Derive training labels from a bounded sample of unlabelled pages, keeping those that have a landmark.

    The article or main element around the densest text determines ``content_start`` and ``content_end``.
    """

    @F.arrow_udf("content_start long, content_end long")
    def find_regions(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_find_landmark_region(parse_page(html.as_py())) for html in htmls],
            _REGION_TYPE,
        )

    sample_df = hash_sample(
        pages.select(sanitize_text("html").alias("html")), ["html"], sample_pages
    )
    return expand_struct(sample_df, find_regions("html")).where(
        "content_start IS NOT NULL"
    )


def learn_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Count token features on pages whose content is ``html[content_start:content_end]``, ignoring rows with nulls.

    Names and cues come from fixed vocabularies, so the result has at most a few thousand entries.
    """
    pages = labelled_df.select("html", "content_start", "content_end").dropna()
    schema = "is_word boolean, name string, place string, cue string, content long, seen long"
    counts_df = (
        pages.mapInArrow(_count_token_features, schema)
        .groupBy(*TokenFeatures._fields)
        .agg(F.sum("content"), F.sum("seen"))
    )
    return TokenWeights(
        {
            TokenFeatures(*features): (content, total)
            for *features, content, total in counts_df.collect()
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column with the blocks that overlap the best span of the full ``html``, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. One
    line break counts as whitespace, and two in a row end a block. The text is empty if the page is null,
    empty or entirely boilerplate. Ties go to the first span. Malformed markup is tolerated, and running
    time is linear in page length, even for very long or deeply nested pages.
    """

    @F.arrow_udf("string")
    def extract_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_fn = cache(weights.of)
        for htmls in batches:
            yield pa.array(
                [extract_page_text(html.as_py(), score_fn) for html in htmls],
                pa.string(),
            )

    return expand_struct(
        pages, F.struct(extract_texts(sanitize_text("html")).alias("text"))
    )


def extract_page_text(html: str, score_fn: Callable[[TokenFeatures], float]) -> str:
    """Return the text of a page's highest-scoring span, excluding likely boilerplate embedded in the article."""
    page = parse_page(html)
    tokens = list(_iter_token_features(page, page.landmark))
    span = range(
        *best_stretch([score_fn(features) * count for features, count in tokens])
    )
    boilerplate = {
        i
        for i, (features, _) in enumerate(tokens)
        if features.is_word and features.is_furniture and score_fn(features) < 0.5
    }
    if all(i in boilerplate or not tokens[i][0].is_word for i in span):
        return ""
    return _render_text(
        page, span, {i for i in boilerplate if tokens[i][0].place in _CENTRAL_POSITIONS}
    )


def best_stretch(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm). Empty if no score is positive."""
    best_span = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_total:
            best_span, best_total = (start, end), total
    return best_span


def _iter_token_features(
    page: Page, landmark: range | None
) -> Iterator[tuple[TokenFeatures, int]]:
    """Yield each token's features and word or tag count. Its place is relative to the landmark, or else the core."""
    center, places = (
        (page.core, ("margin", "core"))
        if landmark is None
        else (landmark, ("outside", "inside"))
    )
    for position, (name, text, _, element, _) in enumerate(page.tokens):
        is_central = position in center
        if text is None:
            # An advert in the middle of an article must not split it, however many tags it has.
            features = TokenFeatures(False, name, places[is_central], element.cue)
            yield features, 0 if is_central and features.is_furniture else 1
        else:
            yield TokenFeatures(
                True, name, places[is_central], element.cue
            ), _word_count(text)


def _word_count(text: str) -> int:
    """Count words, assuming at least one per ten characters to handle scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _find_landmark_region(page: Page) -> tuple[int | None, int | None]:
    if not page.landmark:
        return None, None
    return (
        page.tokens[page.landmark[0]].offset,
        page.tokens[page.landmark[-1]].offset + 1,
    )


def _count_token_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            # Also count each page without its landmark, to learn how reliable the core is on pages that have none.
            for landmark in {None, page.landmark}:
                for token, (features, count) in zip(
                    page.tokens, _iter_token_features(page, landmark), strict=True
                ):
                    # Skip embedded boilerplate: a region label does not say whether it is content.
                    if not (
                        features.is_furniture and features.place in _CENTRAL_POSITIONS
                    ):
                        total_counts[features] += count
                        content_counts[features] += count * (
                            row["content_start"] <= token.offset < row["content_end"]
                        )
    if total_counts:
        columns = zip(
            *(
                (*features, content_counts[features], total_counts[features])
                for features in total_counts
            )
        )
        yield pa.record_batch(
            [pa.array(column) for column in columns],
            [*TokenFeatures._fields, "content", "seen"],
        )


def _render_text(page: Page, span: range, excluded_positions: set[int]) -> str:
    """Render in full every block that has text within ``span``, omitting the tokens at ``excluded_positions``."""
    blocks = []
    parts = []
    is_selected = False
    follows_break = False
    for position, token in enumerate([*page.tokens, None]):
        if token is None or token.ends_block or token.name == "br" and follows_break:
            if is_selected:
                blocks.append(" ".join("".join(parts).split()))
            parts, is_selected = [], False
        elif token.text is not None and position not in excluded_positions:
            parts.append(token.text)
            if not token.text.isspace():
                is_selected = is_selected or position in span
                follows_break = False
        elif token.name == "br":
            parts.append(" ")
            follows_break = True
    return "\n\n".join(filter(None, blocks))
