"""Brute-force Python reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def split_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def fold(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds


def build_token_index(rows, tokenizer, eos_id):
    """Return (doc_id, start, n_tokens, ids_crc32) for each (doc_id, text) row, in input order."""
    index, offset = [], 0
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        index.append(
            (
                doc_id,
                offset,
                len(token_ids),
                crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        offset += len(token_ids)
    return index


def find_base_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text, shingle_size=3):
    words = split_on_whitespace(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def min_reachable_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def hamming_pairs(hashes, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]


def cosine_pairs(vectors, min_similarity):
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector, float) / math.hypot(*vector)

    unit_vectors = [
        (i, unit) for i, unit in enumerate(map(normalize, vectors)) if unit is not None
    ]
    return [
        (a, b)
        for (a, u), (b, v) in combinations(unit_vectors, 2)
        if len(u) == len(v) and u @ v >= min_similarity
    ]


def compute_mix_targets(sizes, weights, budget, max_repeats):
    """Return the target size per source, iteratively redistributing the excess from sources over their cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[rank % len(weights)] for rank, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining
            * source_weights[source]
            / sum(source_weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def benchmark_windows(items, window_size):
    windows = {}
    for item_id, text in items:
        words = split_alphanumeric(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            windows.setdefault(tuple(words[start : start + window_size]), set()).add(
                "" if item_id is None else str(item_id)
            )
    return windows


def find_contamination(text, windows):
    """Return (word count, contaminated word positions, matching benchmark item IDs) for a text."""
    words = split_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, windows)):
        for start in range(len(words) - length + 1):
            if matched_ids := windows.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return len(words), sorted(hit_positions), sorted(item_ids)


def unigram_scores(training_texts, texts):
    """Return (n_tokens, n_known, log10 probability) for each text. None represents the end-of-sequence token."""
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / smoothed_total) for count in freqs),
        )
        for freqs in freqs_per_text
    ]
