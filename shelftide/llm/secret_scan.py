"""Detect credentials in text with a trigram index, using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean trigram query. The query is evaluated on the corpus's
posting lists, and the regex runs only on the resulting candidate documents. A rule with no required
trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.llm.frames import (
    join_lookup,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from shelftide.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    intersect_postings,
    posting_slot,
    build_trigram_query,
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. ``secret`` matches the value, and ``lead`` its required prefix.

    Both are Java regular expressions without capturing groups, and ``secret`` must not match the empty
    string. Matches are leftmost and non-overlapping. A match whose secret is shorter than ``min_length``
    characters is dropped but still consumes its input. A span covers only the secret, or the whole
    match if ``spans_lead`` is set.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    spans_lead: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with the secret captured as group 1."""
        return f"(?:{self.lead})({self.secret})"


# Generic secrets: values assigned to a sensitive name, access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=8,
        spans_lead=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of common keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"[A-Za-z0-9._~+/-]{20,}=*", lead=r"\bBearer "),
    Rule("url_password", r"[^\s:/@]+(?=@)", lead=r"://[^\s:/@]+:"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = "array<struct<start:int, rule:int, end:int, kind:string>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) spans sorted by start, then rule order.

    Offsets are zero-based code points, and ends are exclusive. Spans of different kinds may
    overlap. Null or empty text has no spans, and IDs may be null or duplicated. ``postings`` is an optional
    precomputed full index of these documents from :func:`~shelftide.llm.trigrams.build_postings`.
    Long texts are indexed and verified in full, without truncation.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if postings is None:
        postings = build_postings(
            docs,
            sanitize_text(),
            set().union(*(query.trigrams() for query in queries.values())),
        )
    candidates_col = unique_column_name(docs, "candidates")
    candidate_bitmaps = intersect_postings(postings, list(queries.values())).toDF(
        "key", candidates_col
    )
    with_candidates = join_lookup(
        docs,
        F.shiftright(posting_slot(), 6),
        candidate_bitmaps,
        F.lit(8 * len(queries)),
    )

    def is_candidate(rule: Rule) -> Column:
        if rule not in queries:
            return F.lit(True)
        bitmap = F.col(candidates_col)[list(queries).index(rule)]
        return F.coalesce(
            F.getbit(bitmap, posting_slot().bitwiseAND(63).cast("int")) == 1,
            F.lit(False),
        )

    empty_spans = F.array().cast(_SPANS_TYPE)
    spans_per_rule = [
        F.when(
            is_candidate(rule) & sanitize_text().rlike(rule.pattern),
            _find_rule_spans(rule, rule_index),
        ).otherwise(empty_spans)
        for rule_index, rule in enumerate(rules)
    ]
    secrets = F.transform(
        F.sort_array(F.concat(empty_spans, *spans_per_rule)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return expand_struct(with_candidates, F.struct(secrets.alias("secrets"))).drop(
        candidates_col
    )


def _find_rule_spans(rule: Rule, rule_index: int) -> Column:
    """Return a rule's spans. Each end offset is the cumulative length of the gaps and matches up to that point."""
    matches, secrets = (
        F.regexp_extract_all(sanitize_text(), F.lit(rule.pattern), group)
        for group in (0, 1)
    )
    gaps = F.split(sanitize_text(), rule.pattern)
    offset_deltas = F.zip_with(
        gaps, matches, lambda gap, match: F.length(F.concat_ws("", gap, match))
    )

    def span_length(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.spans_lead else secret),
        )

    def build_span(length: Column, end: Column) -> Column:
        return F.struct(end - length, F.lit(rule_index), end, F.lit(rule.kind))

    spans = F.zip_with(
        F.zip_with(matches, secrets, span_length),
        _prefix_sums(offset_deltas),
        build_span,
    ).cast(_SPANS_TYPE)
    return F.filter(spans, lambda span: span["start"].isNotNull())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan, since appending to an array would be O(n^2)."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    # Wrap the values in a single-element array so they are evaluated once despite being referenced twice.
    return F.transform(F.array(values), scan)[0]
