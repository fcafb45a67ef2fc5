"""Store a corpus as token id files that support random access to individual documents.

A folder contains ``frames/*.zst`` in the :mod:`clickloom.llm.seekable` format and a Parquet
``manifest`` table with one row per file. Each task attempt writes to unique file names, and only
files listed in the committed manifest are read. A lost executor therefore leaves at most a few
orphaned files.

Executors access the folder through ``pyarrow.fs``, so it can be a mounted path or an HDFS, S3 or
Google Cloud Storage URI.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.errors import InputError
from clickloom.llm.documents import select_id_and_text
from clickloom.llm.runs import RaggedArray, lengths_to_offsets, concat_ranges
from clickloom.llm.seekable import FrameReader, FrameWriter
from clickloom.llm.subwords import SubwordEncoder
from clickloom.llm.tasks import (
    Columns,
    bounded_slices,
    chunk_slices,
    map_batches,
    valid_utf8_text,
)
from clickloom.operators.parallelism import get_shuffle_parallelism
from clickloom.operators.pinning import checkpoint
from clickloom.sources.storage import escape_glob, exists, qualify_path

TOKENS_PER_FILE = 1 << 27

# Limits a file's footer tables to 20 MB, since readers load them in full.
MAX_DOCUMENTS_PER_FILE = 1 << 20

_TOKENS_PER_BATCH = 1 << 20
_FILE_SCHEMA = (
    "file string, task int, number int, first_id long, last_id long, n_documents long, "
    "n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_per_file: int = TOKENS_PER_FILE,
    level: int = 3,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the documents in ascending id order.

    Returns the manifest. The folder must not already exist. A null or empty text is encoded as just
    ``end_id``. Null ids sort first, and rows with duplicate ids are all written, ordered by text.
    The writer rolls over to a new file after the document that reaches ``tokens_per_file``.

    Texts are never truncated. Extra columns are ignored, and empty input produces no token files.
    """
    spark, folder = docs.sparkSession, qualify_path(docs.sparkSession, folder)
    if exists(spark, folder):
        raise InputError(f"will not write token files to {folder}: it exists")
    encoder = SubwordEncoder(tokenizer_path)
    dtype = encoder.dtype
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise InputError(
            f"the end id {end_id} does not fit the vocabulary's type {dtype}"
        )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                tokens = broadcast_encoder.value.encode(
                    batch["text"][chunk]
                ).ending_with(end_id)
                yield from zip(batch["doc_id"][chunk].to_pylist(), tokens)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        documents = tokenize(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_doc in enumerate(documents):
            file_name = f"part-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.zst"
            remaining_docs = chain([first_doc], documents)
            stats = _write_file(
                folder, file_name, remaining_docs, dtype, tokens_per_file, level
            )
            yield {
                "file": [file_name],
                "task": [partition_id],
                "number": [file_index],
                **stats,
            }

    texts_df = select_id_and_text(docs, id_column, text_column)
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = checkpoint(
        map_batches(
            sorted_df.withColumn("text", valid_utf8_text("text")),
            write_partition,
            _FILE_SCHEMA,
        )
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    manifest_df = files_df.withColumn("start", running_total - col("n_tokens")).drop(
        "task", "number"
    )
    manifest_df.write.parquet(posixpath.join(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per token file.

    Columns are ``file``, ``first_id``, ``last_id``, ``n_documents``, ``n_tokens`` and ``start``.
    """
    return spark.read.parquet(escape_glob(posixpath.join(folder, "manifest")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A frame checksum mismatch raises an error.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(folder, entry["file"], entry["start"])

    files_df = read_manifest(spark, folder).select("file", "start")
    return map_batches(
        files_df.repartition(get_shuffle_parallelism(spark)),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


def fetch_documents(folder: str, doc_ids: DataFrame) -> DataFrame:
    """Read the documents whose ids are in the first column of ``doc_ids``.

    The output schema matches :func:`read_token_files`. Files are pruned by id range, and only the
    matching documents' frames are fetched and decompressed. Unknown and null ids are ignored, and
    the requested ids are deduplicated.
    """
    spark, folder = doc_ids.sparkSession, qualify_path(doc_ids.sparkSession, folder)
    # Safe to collect: like any table's file listing, this has one entry per few hundred megabytes.
    manifest = read_manifest(spark, folder).dropna().orderBy("start").toArrow()
    broadcast_manifest = spark.sparkContext.broadcast(manifest)

    def locate_files(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        files = broadcast_manifest.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            first_file = np.searchsorted(files["last_id"].to_numpy(), ids)
            n_files = (
                np.searchsorted(files["first_id"].to_numpy(), ids, "right") - first_file
            )
            yield {
                "number": concat_ranges(first_file, n_files),
                "doc_id": np.repeat(ids, n_files),
            }

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            file_indices, counts = np.unique(
                batch["number"].to_numpy(), return_counts=True
            )
            ids_by_file = RaggedArray(
                batch["doc_id"].to_numpy(), lengths_to_offsets(counts)
            )
            for entry, ids in zip(
                broadcast_manifest.value.take(file_indices).to_pylist(), ids_by_file
            ):
                yield from _read_file(folder, entry["file"], entry["start"], ids)

    requested_df = (
        doc_ids.select(doc_ids[0].cast("long").alias("doc_id")).dropna().distinct()
    )
    located_df = map_batches(requested_df, locate_files, "number long, doc_id long")
    by_file_df = located_df.repartition(
        get_shuffle_parallelism(spark), "number"
    ).sortWithinPartitions("number")
    return map_batches(by_file_df, read_partition, _DOCUMENT_SCHEMA)


def _write_file(
    folder: str,
    file_name: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    dtype: np.dtype,
    tokens_per_file: int,
    level: int,
) -> Columns:
    """Write documents to one file, up to its size limits, and return its manifest statistics."""
    file_system, path = _resolve_path(folder, file_name)
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream, dtype, level)
        for doc_id, tokens in documents:
            writer.add(doc_id, tokens)
            if (
                writer.n_tokens >= tokens_per_file
                or len(writer.doc_ids) >= MAX_DOCUMENTS_PER_FILE
            ):
                break
        writer.finish()
    non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [None]
    return {
        "first_id": non_null_ids[:1],
        "last_id": non_null_ids[-1:],
        "n_documents": [len(writer.doc_ids)],
        "n_tokens": [writer.n_tokens],
    }


def _read_file(
    folder: str,
    file_name: str,
    token_offset: int,
    requested_ids: np.ndarray | None = None,
) -> Iterator[Columns]:
    file_system, path = _resolve_path(folder, file_name)
    with file_system.open_input_file(path) as file:
        reader = FrameReader(file, file_name)
        doc_indices = np.arange(len(reader.doc_ids))
        if requested_ids is not None:
            doc_indices = np.flatnonzero(
                pc.is_in(reader.doc_ids, pa.array(requested_ids))
            )
        lengths = np.diff(reader.starts)[doc_indices]
        for chunk in bounded_slices(lengths, _TOKENS_PER_BATCH):
            tokens = np.frombuffer(
                b"".join(reader.read(doc_indices[chunk])), reader.dtype
            )
            yield {
                "doc_id": reader.doc_ids.take(doc_indices[chunk]),
                "start": token_offset + reader.starts[doc_indices[chunk]],
                "n_tokens": lengths[chunk],
                "ids": RaggedArray(
                    tokens.astype("<u4"), lengths_to_offsets(lengths[chunk])
                ).pack(),
            }


def _resolve_path(folder: str, file_name: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of a token file, given a Hadoop-style folder URI."""
    path = posixpath.join(folder, "frames", file_name)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
