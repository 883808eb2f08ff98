"""Queries that run the corpus operators with production settings on the tables in a folder.

The folder contains ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` as ``NAME.parquet``. Each query processes every row of its input table.
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.llm.alignment import (
    PAIR_COUNTS_SCHEMA,
    Alignment,
    Columns,
    count_pairs,
    map_alignments,
    score_links,
)
from shelftide.llm.byte_encoders import ByteLevelEncoder, SentencePieceEncoder
from shelftide.llm.class_lm import score_texts, train_class_model
from shelftide.llm.decontamination import mark_contamination
from shelftide.llm.embedding_dedup import cluster_embeddings
from shelftide.llm.encoders import WordEncoder
from shelftide.llm.html_extraction import (
    extract_main_text,
    label_by_landmarks,
    learn_token_weights,
)
from shelftide.llm.language_id import identify_language, learn_dictionaries
from shelftide.llm.mixing import Recipe, plan_mix
from shelftide.llm.packing import (
    split_into_pieces,
    build_packed_sequences,
    assign_to_sequences,
)
from shelftide.llm.prefix_trie import PrefixTrie, build_trie, build_conversation_steps
from shelftide.llm.secret_scan import BASE_RULES, find_secrets
from shelftide.llm.simhash import cluster_by_simhash
from shelftide.llm.token_files import read_token_documents, write_token_files
from shelftide.llm.toxicity import score_toxicity, train_toxicity
from shelftide.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
MIN_COSINE = 0.9
MIX_CONFIG = Recipe(weights=(5, 2, 1), budget=1.5, max_repeats=2)
BENCHMARK_WINDOW = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS, PACKED_END_ID = 2048, 0

_ID_SPAN_BITS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def export_tokens(
    docs: DataFrame,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Write documents as token files, by default to the shared scratch folder, and return their document index."""
    target = target or new_scratch_path(docs.sparkSession, "tokens")
    encoder = WordEncoder(_tokenizer_path(tokenizer_dir, TOKENIZER_FILE))
    write_token_files(docs, target, encoder, END_ID, shuffle_seed=shuffle_seed)
    return read_token_documents(docs.sparkSession, target)


def token_file_index(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token IDs and return each document's location and token checksum."""
    return export_tokens(read_table(spark, folder, "documents"), target, tokenizer_dir)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is the cluster's representative."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), MIN_COSINE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose HTML landmarks mark the article."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, learn_token_weights(label_by_landmarks(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a class-based model and a unigram baseline (1/7 held out)."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(7, 2)
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and return a digest of the matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return mark_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability (1/5 of the labels held out)."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(5, 0)
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with the margin as its score and a low-margin flag (1/3 held out)."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(3, 1)
    predictions = identify_language(docs, learn_dictionaries(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("margin").alias("score"),
        "rejected",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation prefix, the number of conversations sharing it, and the tokens saved by reuse."""
    return describe_trie(
        build_trie(build_conversation_steps(read_table(spark, folder, "conversations")))
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the IDs of the conversations that end at it."""
    id_buckets = trie.members.groupBy(
        "rank", F.shiftright("conv_id", _ID_SPAN_BITS).alias("span")
    )
    serialized = id_buckets.agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
        .cast("binary")
        .alias("ids")
    )
    sorted_ids = serialized.repartition("rank").sortWithinPartitions("rank", "span")
    digests = sorted_ids.mapInArrow(_digest_members, "first_rank long, digest string")
    ends_digest = (
        F.when(F.col("n_ends") > 0, F.col("digest"))
        .otherwise(sha256().hexdigest())
        .alias("ends_sha256")
    )
    node_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return trie.nodes.join(digests, "first_rank").select(*node_columns, ends_digest)


def tokenizer_agreement(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens from two tokenizers and score the alignment links by corpus frequency."""
    encoder_a = ByteLevelEncoder(
        _tokenizer_path(tokenizer_dir, BYTE_TOKENIZER_FILE), plain_specials=True
    )
    encoder_b = SentencePieceEncoder(
        _tokenizer_path(tokenizer_dir, PIECE_TOKENIZER_FILE)
    )
    schema = f"n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, {PAIR_COUNTS_SCHEMA}"
    summaries = materialize(
        map_alignments(
            read_table(spark, folder, "documents"),
            encoder_a,
            encoder_b,
            _summarize_alignment,
            schema,
        )
    )
    return score_links(summaries, count_pairs(summaries)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token IDs."""
    pieces = (
        _load_document_pieces(spark, folder, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return assign_to_sequences(pieces, SEQUENCE_TOKENS)


def training_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token IDs and piece lengths."""
    return build_packed_sequences(
        assign_to_sequences(
            _load_document_pieces(spark, folder, tokenizer_dir), SEQUENCE_TOKENS
        )
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _load_document_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None
) -> DataFrame:
    encoder = ByteLevelEncoder(_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER_FILE))
    return split_into_pieces(
        read_table(spark, folder, "documents"), encoder, PACKED_END_ID, SEQUENCE_TOKENS
    )


def _summarize_alignment(aligned: Alignment) -> Columns:
    digests = [
        sha256(groups).hexdigest() if groups else ""
        for groups in aligned.written_groups().to_pylist()
    ]
    token_counts = {"n_a": aligned.a.counts, "n_b": aligned.b.counts}
    alignment_stats = {
        "n_groups": aligned.group_counts,
        "n_links": aligned.link_counts,
        "groups_sha256": pa.array(digests),
    }
    return token_counts | alignment_stats | aligned.tallies()


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each rank's member IDs.

    Hashing is sequential, so a large group's IDs are sorted and serialized in parallel upstream, and only
    the resulting bytes are streamed through a single task.
    """

    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["rank"].to_pylist(), batch["ids"].to_pylist())
        )
        for rank, members in groupby(rows, itemgetter(0)):
            digest = sha256(next(members)[1])
            for _, ids in members:
                digest.update(b"," + ids)
            yield {"first_rank": rank, "digest": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


COMMANDS = {
    query.__name__: query
    for query in (
        page_texts,
        document_languages,
        simhash_duplicates,
        embedding_duplicates,
        benchmark_overlap,
        secret_spans,
        toxicity_scores,
        language_model_scores,
        source_mix,
        token_file_index,
        packing_plan,
        training_sequences,
        tokenizer_agreement,
        shared_prefixes,
    )
}
