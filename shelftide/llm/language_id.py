"""Compression-based language identification.

Each language has a zstandard dictionary made of raw text in that language. A text is compressed
with every dictionary, and the one that gives the smallest output determines the predicted language.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from string import ascii_lowercase

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftide.llm.frames import uniform_hash, share, sanitize_text, expand_struct

UNDETERMINED = "und"

# Compress long texts in chunks; otherwise matches would soon come from the text itself rather than the dictionary.
_CHUNK_BYTES = 4096
# Try the fast compression level first, and fall back to the higher level if the margin is below this threshold.
_LEVELS, _CLEAR_MARGIN = (5, 13), 0.08
_LETTERS_ONLY_TABLE = bytes(
    code if code >= 128 or chr(code) in ascii_lowercase else ord(" ")
    for code in range(256)
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "margin": pa.float64()})


def learn_dictionaries(
    docs: DataFrame, sample_texts: int = 200, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from the deduplicated lines of up to ``sample_texts`` full texts.

    Rows with a null ``lang`` or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, so the two limits bound the data collected to the driver and broadcast.
    """
    labelled_df = docs.where(F.col("lang").isNotNull() & has_letter())
    labelled_df = labelled_df.select(
        "lang", uniform_hash("text").alias("draw"), sanitize_text().alias("text")
    )
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} languages; raise max_languages."
        )
    if not lang_counts:
        return {}
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * sample_texts / count)
        )
    )
    candidates_df = labelled_df.where(
        F.col("draw") < fractions[F.col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = sorted(
        candidates_df.withColumn("place", row_number)
        .where(F.col("place") <= sample_texts)
        .collect()
    )
    return {
        lang: b"".join(
            dict.fromkeys(
                _normalize_letters(line)
                for row in rows
                for line in row.text.splitlines()
            )
        )
        for lang, rows in groupby(sample, lambda row: row.lang)
    }


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return sanitize_text().rlike(r"\p{L}")


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``margin`` and ``rejected`` columns, based only on each document's full text.

    ``margin``, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best
    (or over no dictionary, if there is only one). Documents below ``min_margin`` are ``rejected``, though
    ``lang_pred`` still holds the best guess; ties go to the language that sorts first. Texts that are
    null or have no letters get ``und`` with margin 0, as do all texts if ``dictionaries`` is empty.
    """
    broadcast_dicts = share(docs.sparkSession, dict(dictionaries))

    @F.arrow_udf("lang_pred string, margin double")
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dicts.value)
        for texts in batches:
            yield pa.array(
                [classifier.predict(text.as_py()) for text in texts], _PREDICTION_TYPE
            )

    predicted_df = expand_struct(docs, predict_languages(sanitize_text()))
    return predicted_df.withColumn(
        "rejected",
        (F.col("margin") < min_margin) | (F.col("lang_pred") == UNDETERMINED),
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        contents = [dictionaries[language] for language in self._languages] + [b""] * (
            len(dictionaries) == 1
        )
        self._compressors = [
            [_build_compressor(content, level) for content in contents]
            for level in _LEVELS
        ]

    def predict(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = memoryview(_normalize_letters(text))
        chunks = [
            normalized[start : start + _CHUNK_BYTES]
            for start in range(0, len(normalized), _CHUNK_BYTES)
        ]
        for compressors in self._compressors:
            sizes = [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
            best_idx = min(range(len(self._languages)), key=sizes.__getitem__)
            margin = max(1 - sizes.pop(best_idx) / min(sizes), 0.0)
            if margin >= _CLEAR_MARGIN:
                break
        return self._languages[best_idx], margin


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    # Pad the content because zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False
    )


def _normalize_letters(text: str) -> bytes:
    """Lowercase the text and collapse each run of ASCII digits, punctuation and whitespace to a single space."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )
