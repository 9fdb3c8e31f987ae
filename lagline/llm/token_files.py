"""Store token IDs in flat binary files with Elias-Fano encoded document boundaries.

A token folder contains a Parquet `manifest` listing its parts in order, and three files per part:

- `.ids`: the concatenated token IDs of all documents, as little-endian unsigned integers of two
  bytes, or four if the vocabulary requires it. A training job can memory-map this file.
- `.bounds`: the start offset of each document plus the final end offset, Elias-Fano encoded.
  This takes about 12 bits per 1,000-token document, compared with 64 for a plain offset table.
- `.docs`: the `doc_id` of each document, as a Parquet file.

Executors read and write parts through Arrow filesystems (shared mount, HDFS, S3, etc.).
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from lagline.llm.arrays import lengths_to_offsets, to_lists
from lagline.llm.elias_fano import EliasFano
from lagline.llm.frames import map_batches, scratch_tables, text_slices, write_table
from lagline.llm.subwords import get_encoder, read_tokenizer, append_end_id
from lagline.llm.texts import slice_by_bytes, text_bytes, unflatten
from lagline.sinks.filesystem import Folder

# Roll over to a new part once the current one reaches this many tokens.
PART_TOKENS = 1 << 28

_SLICE_BYTES = 4 << 20
_READ_TOKENS = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class TokenPart:
    """Random-access reader for the documents in one part, by index. Does not require Spark."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self._files, root = _resolve_filesystem(folder)
        self._stem = f"{root}/{name}"
        self._id_type = np.dtype(f"<u{id_bytes}")
        with self._files.open_input_stream(f"{self._stem}.bounds") as file:
            self.bounds = EliasFano.from_bytes(file.read())

    def __len__(self) -> int:
        return self.bounds.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids(*self.bounds.select(index, 2))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs between two offsets. Raises an error if the file is truncated."""
        item_size = self._id_type.itemsize
        with self._files.open_input_file(f"{self._stem}.ids") as file:
            content = file.read_at(item_size * int(end - start), item_size * int(start))
        return np.frombuffer(content, self._id_type, end - start)

    def doc_ids(self) -> pa.Array:
        """Read the `doc_id` of each document."""
        with self._files.open_input_file(f"{self._stem}.docs") as file:
            return (
                pq.ParquetFile(file).read(use_threads=False)["doc_id"].combine_chunks()
            )


def _write_part(
    folder: str, encoded_batches: Iterable[tuple], id_bytes: int, part_tokens: int
) -> pa.RecordBatch:
    """Write batches of documents until the part is full, and return its manifest entry."""
    filesystem, root = _resolve_filesystem(folder)
    name = f"part-{uuid.uuid4().hex}"
    doc_ids = []
    lengths = []
    n_tokens = 0
    with filesystem.open_output_stream(f"{root}/{name}.ids") as file:
        for batch_doc_ids, ids, offsets in encoded_batches:
            file.write(ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.extend(batch_doc_ids.to_pylist())
            lengths.append(np.diff(offsets))
            if (n_tokens := n_tokens + len(ids)) >= part_tokens:
                break
    with filesystem.open_output_stream(f"{root}/{name}.bounds") as file:
        file.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
    with filesystem.open_output_stream(f"{root}/{name}.docs") as file:
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
        pq.write_table(
            table, file, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
        )
    sizes = {
        "id_bytes": [id_bytes],
        "n_documents": [len(doc_ids)],
        "n_tokens": [n_tokens],
    }
    return pa.record_batch({"name": [name], **sizes})


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write a new token folder and return its manifest.

    Documents are ordered by `doc_id` ascending with nulls last, then by text hash. Duplicate rows
    are preserved. A null or empty text is encoded as just `end_id`. Other columns are ignored, and
    empty input produces an empty manifest.

    Each task attempt writes to unique file names and the manifest lists only committed attempts,
    so executor loss can't corrupt the output. The manifest is written last.
    """
    spark = documents.sparkSession
    target = Folder(spark, path)
    target.create()
    folder = target.absolute_path()
    broadcast_tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(broadcast_tokenizer.value)
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        encoded_batches = (
            (batch["doc_id"], *append_end_id(*encoder.encode(batch["text"]), end_id))
            for batch in text_slices(batches, _SLICE_BYTES)
        )
        for first_batch in encoded_batches:
            yield _write_part(
                folder, chain([first_batch], encoded_batches), id_bytes, part_tokens
            )

    doc_id_order = col("doc_id").asc_nulls_last()
    # Range partitioning samples its keys, so use a hash instead of the full text. The source
    # partition ID acts as a salt that spreads heavily duplicated rows across partitions.
    sorted_df = (
        documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .withColumns({"content": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(doc_id_order, "content", "origin")
        .sortWithinPartitions(doc_id_order, "content")
    )
    written_df = map_batches(
        sorted_df.select("doc_id", "text"),
        write_partition,
        "name string, id_bytes long, n_documents long, n_tokens long",
    )
    part_window = Window.orderBy("part")
    position_cols = {
        "part": row_number().over(part_window) - 1,
        "start": F.sum("n_tokens").over(part_window) - col("n_tokens"),
    }
    with scratch_tables() as write_scratch:
        parts_df = write_scratch(
            written_df.withColumn("part", monotonically_increasing_id())
        )
        return write_table(parts_df.withColumns(position_cols), f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a token folder into a DataFrame with one row per document.

    The columns are `doc_id`, `start` (global token offset), `n_tokens` and `ids`. `ids` is an
    array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path).absolute_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part = TokenPart(folder, entry["name"], entry["id_bytes"])
            doc_ids = part.doc_ids()
            part_bounds = part.bounds.select(0, len(part) + 1)
            for doc_slice in slice_by_bytes(part_bounds, _READ_TOKENS):
                bounds = part_bounds[doc_slice.start : doc_slice.stop + 1]
                ids = part.ids(bounds[0], bounds[-1]).astype("<i4")
                offsets = bounds - bounds[0]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": (
                            unflatten(ids, 4 * offsets)
                            if packed
                            else to_lists(ids, offsets)
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )
