"""Store a tokenized corpus in Arrow IPC files, packed into fixed-length sequences.

A folder holds one ``.arrow`` file per shard and a Parquet ``manifest`` that lists them in order.
Each row of a file is one sequence:

``input_ids``
    a fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
``attention_mask``
    a fixed-size list of booleans, false only for the padding of a shard's last sequence;
``doc_ids``, ``doc_ends``
    the documents that end in the sequence, and the exclusive end offset of each.

Files are uncompressed, and every record batch but the last has the same number of rows, so a
reader can memory-map a file and access any sequence without copying or scanning.

Each task attempt writes a uniquely named file, and Spark commits only one attempt's row to the
manifest. Partial files left by a lost executor are therefore never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.llm.batches import to_list_array, iter_text_chunks
from shelftide.llm.encoders import TextEncoder
from shelftide.llm.frames import share, sanitize_text, with_exclusive_cumsum
from shelftide.sources.files import Folder

_MANIFEST_SCHEMA = "shard int, file string, documents long, tokens long"
_DOCUMENTS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "n_tokens", "ids_crc32")}
)
_TEXT_BYTES_PER_CHUNK = 4 << 20
_SEQUENCES_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    sequence_length: int = 2048,
    shuffle_seed: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered
    by text hash, and null ids sort last. Empty input produces a manifest with no files. Long texts
    span as many sequences as needed. Other columns are ignored. The folder must be accessible to
    pyarrow on every executor.

    With a ``shuffle_seed``, rows are ordered by a hash of the seed, the id and the input position.
    This spreads out the copies of a document so they don't end up in the same training sequence.
    """
    spark = docs.sparkSession
    location = Folder(spark, folder)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    # Identical rows are interchangeable, so salting by source partition is safe and avoids skew from duplicates.
    salt = F.spark_partition_id()
    if shuffle_seed is not None:
        sort_keys = ["origin"]
        salt = F.xxhash64(
            F.lit(shuffle_seed), "doc_id", F.monotonically_increasing_id()
        )
    partitioned = texts.withColumn("origin", salt).repartitionByRange(
        *sort_keys, "origin"
    )
    id_type = np.uint16 if max(encoder.largest_id, end_id) < 2**16 else np.uint32
    write_shard = partial(
        _write_shard,
        location.uri,
        share(spark, encoder),
        end_id,
        id_type,
        sequence_length,
    )
    manifest = (
        partitioned.sortWithinPartitions(*sort_keys)
        .drop("origin")
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(location.path("manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``shard``, ``file`` name, ``documents`` and ``tokens`` counts, and ``start`` token offset."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        Folder(spark, folder).path("manifest")
    )
    return with_exclusive_cumsum(shards, ["shard"], "start", F.col("tokens"))


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    ``start`` is the document's global token offset, excluding padding. The checksum covers its
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartition(max(manifest.count(), 1))
    read_shards = partial(_read_shards, Folder(spark, folder).uri)
    return partitioned.mapInArrow(
        read_shards, ", ".join(f"{name} long" for name in _DOCUMENTS_SCHEMA.names)
    )


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_rows + len(self._reader.get_batch(last_index))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        if not 0 <= index < self._reader.num_record_batches * self._batch_rows:
            raise IndexError(index)
        batch = self._reader.get_batch(index // self._batch_rows)
        row = index % self._batch_rows
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class _Packer:
    """Packs a stream of tokenized documents into record batches of fixed-length sequences."""

    def __init__(self, id_type: type, length: int):
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        self.schema = pa.schema(
            fields, {"sequences_per_batch": str(_SEQUENCES_PER_BATCH)}
        )
        self._length = length
        self._ids = np.zeros(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.zeros(0, np.int64)

    def add(
        self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Buffer the documents and yield any full batches."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        while len(self._ids) >= _SEQUENCES_PER_BATCH * self._length:
            yield self._cut(_SEQUENCES_PER_BATCH * self._length)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer, zero-padding the last sequence to full length."""
        if len(self._ids):
            yield self._cut(len(self._ids))

    def _cut(self, num_tokens: int) -> pa.RecordBatch:
        ids = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        num_docs = np.searchsorted(self._ends, num_tokens, side="right")
        sequence_indices, last_positions = np.divmod(
            self._ends[:num_docs] - 1, self._length
        )
        docs_per_sequence = np.bincount(
            sequence_indices, minlength=len(ids) // self._length
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids), dtype=np.int32) < num_tokens), self._length
            ),
            to_list_array(self._doc_ids[:num_docs], docs_per_sequence),
            to_list_array((last_positions + 1).astype(np.int32), docs_per_sequence),
        ]
        self._ids, self._doc_ids, self._ends = (
            self._ids[num_tokens:],
            self._doc_ids[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )
        return pa.record_batch(columns, schema=self.schema)


def _write_shard(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    id_type: type,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    filename = f"shard-{shard:06d}-{uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    packer = _Packer(id_type, length)
    num_docs = 0
    num_tokens = 0
    with filesystem.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_file(
        sink, packer.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
                ids, lengths = encoder.value.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                for full_batch in packer.add(doc_ids[: len(texts)], ids, lengths + 1):
                    writer.write_batch(full_batch)
                doc_ids, num_docs, num_tokens = (
                    doc_ids[len(texts) :],
                    num_docs + len(texts),
                    num_tokens + len(ids),
                )
        for final_batch in packer.finish():
            writer.write_batch(final_batch)
    yield pa.record_batch(
        {
            "shard": np.int32([shard]),
            "file": [filename],
            "documents": [num_docs],
            "tokens": [num_tokens],
        }
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_file_documents(
                TokenFile(f"{folder}/{shard['file']}"), shard["start"]
            )


def _read_file_documents(token_file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    checksum = num_tokens = 0
    for batch in token_file.batches():
        ids = batch["input_ids"].flatten().to_numpy().astype("<u4")
        sequence_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        end_offsets = (
            sequence_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        *segments, remainder = np.split(ids, end_offsets)
        rows = []
        for doc_id, segment in zip(
            batch["doc_ids"].flatten().to_pylist(), segments, strict=True
        ):
            num_tokens += len(segment)
            rows.append(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "n_tokens": num_tokens,
                    "ids_crc32": crc32(segment, checksum),
                }
            )
            start = start + num_tokens
            checksum = 0
            num_tokens = 0
        checksum = crc32(remainder, checksum)
        num_tokens = num_tokens + len(remainder)
        yield pa.RecordBatch.from_pylist(rows, _DOCUMENTS_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix(
            "file:"
        ).removeprefix("//")
    # Hadoop and pyarrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
