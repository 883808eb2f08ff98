"""Pipeline from raw documents to token files: language filtering, deduplication, decontamination, mixing, tokenization.

Every stage takes a SparkSession, the previous stage's output, and the corpus directory.
All but the last preserve the input columns, regardless of their names. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.cli import main
from shelftide.llm import queries
from shelftide.llm.decontamination import drop_contaminated
from shelftide.llm.language_id import has_letter, identify_language, learn_dictionaries
from shelftide.llm.mixing import mix_sources
from shelftide.llm.simhash import drop_near_duplicates
from shelftide.llm.token_files import read_token_documents
from shelftide.sources.scratch import materialize, new_scratch_path, short_lived_scratch

_log = logging.getLogger(__name__)


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters (including null and empty texts) and texts whose language is ambiguous, e.g. a tie.

    Duplicate rows are kept or dropped together. If the corpus has no ``lang`` labels to learn from,
    a warning is logged and every text containing a letter is kept.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        _log.warning(
            "No document with a letter has a lang, so none is dropped for its language."
        )
        return docs.where(has_letter())
    nested_df = docs.select("text", F.struct("*").alias("document"))
    return (
        identify_language(nested_df, dictionaries)
        .where("NOT rejected")
        .select("document.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per cluster of exact and near duplicates.

    Null and empty texts form one cluster. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table, including duplicate rows. Null texts are kept."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source approximates its target. Upsampled rows keep their id.

    Null is treated as a regular source, a null text has zero words, and duplicate input rows are all counted.
    """
    return mix_sources(docs, queries.MIX_CONFIG)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files, shuffled to spread out duplicate rows, and return each row's location in them.

    A null or empty text is encoded as just the end-of-document token. Document ids may be null.
    """
    return queries.export_tokens(docs, target, shuffle_seed=queries.MIX_CONFIG.seed)


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents table and write token files to ``target``, or to the shared scratch directory.

    Each stage's output is materialized as Parquet, so losing an executor recomputes at most one stage.
    The intermediate outputs are deleted at the end; only the token files are kept.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    target = target or new_scratch_path(spark, "tokens")
    with short_lived_scratch(spark):
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        write_stage(spark, docs, sf_dir, target)
    return read_token_documents(spark, target)


if __name__ == "__main__":
    main(commands={"run": run}, program="corpus_pipeline")
