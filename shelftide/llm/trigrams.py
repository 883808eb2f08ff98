"""A trigram inverted index, queried with Boolean expressions derived from regular expressions.

A query is a prefilter: every text that matches the regex satisfies it, but false positives are
possible. Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts are
lowercased before indexing.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of exact strings tracked for a subexpression.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query that any text matching ``pattern`` must satisfy.

    Returns :data:`MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def posting_slot() -> Column:
    """Return a document's slot in the posting lists. Collisions are harmless, as they only add candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def build_postings(
    docs: DataFrame, text: Column, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with a document bitmap (``bits``) per ``trigram`` and ``block`` of 64 slots.

    Blocks split up the long posting lists of common trigrams. If ``trigrams`` is given, only those
    are indexed, which is enough for a single scan. Otherwise all trigrams are indexed, and the
    index can be reused for any regex.
    """
    lowercased = docs.select(
        posting_slot().alias("slot"), F.lower(text).alias("folded")
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("folded", F.lit("(?s)(?=(...))"), 1)
        )
    else:
        requested = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = F.filter(
            requested, lambda trigram: F.contains("folded", trigram)
        )
    entries = lowercased.select(
        F.explode(doc_trigrams).alias("trigram"),
        F.shiftright("slot", 6).alias("block"),
        "slot",
    )
    return entries.groupBy("trigram", "block").agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    )


def intersect_postings(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each ``block`` that has a candidate, with one bitmap of matching slots per query in ``candidates``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bitmaps_by_trigram = F.map_from_entries(
        F.collect_list(F.struct("trigram", "bits"))
    ).alias("lists")
    blocks = (
        postings.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(bitmaps_by_trigram)
    )
    candidates = (
        F.array(*map(_match_bitmap, queries)).cast("array<long>").alias("candidates")
    )
    return blocks.select("block", candidates).where(
        F.exists("candidates", lambda bits: bits != 0)
    )


def _match_bitmap(query: str | TrigramQuery) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("lists", F.lit(query)), F.lit(0))
    bitwise_op = "bitwiseAND" if query.needs_all else "bitwiseOR"
    return reduce(
        lambda left, right: getattr(left, bitwise_op)(right),
        map(_match_bitmap, query.parts),
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings that a sequence of regex nodes matches if there are few, or else its trigram query."""
    required, exact_strings, is_exact = [], {""}, True
    for node in nodes:
        analysis = _analyze_node(*node)
        if isinstance(analysis, TrigramQuery):
            required += [_as_query(exact_strings), analysis]
            exact_strings, is_exact = {""}, False
            continue
        if len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings, is_exact = {""}, False
        exact_strings = {
            prefix + suffix for prefix in exact_strings for suffix in analysis
        }
    return exact_strings if is_exact else _all_of([*required, _as_query(exact_strings)])


def _analyze_node(opcode, args) -> set[str] | TrigramQuery:
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else MATCH_ALL
    if opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXACT_STRINGS:
        return _analyze_alternation(
            [
                _analyze_node(syntax.LITERAL, code)
                for code in range(args[0], args[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in args])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in args[1]])
    if opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _analyze_sequence(args[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, body = args
        if max_count <= 3:
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
        return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(merged := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of([_as_query(branch) for branch in branches])


def _as_query(analysis: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(analysis, TrigramQuery):
        return analysis
    return _any_of(
        [
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in analysis
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return (
        queries[0]
        if len(set(queries)) == 1
        else TrigramQuery(False, frozenset(queries))
    )
