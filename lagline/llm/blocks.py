"""Split a corpus into blocks of a few megabytes and compute global counts for each block's keys.

Some operators need the corpus-wide frequency of every word or short byte sequence in a text. One
row per occurrence would be many times larger than the text itself. Instead, each block sends its
distinct keys as packed arrays to hash buckets, which aggregate the counts and return the totals.
A key takes at most one entry per block regardless of its frequency, which avoids hot keys.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from lagline.llm.arrays import segment_ids, run_start_mask
from lagline.llm.frames import (
    Store,
    split_batches_by_key,
    map_batches,
    text_slices,
    unwrap_row,
)
from lagline.llm.texts import flatten, unflatten

BLOCK_BYTES = 4 << 20
MIN_BUCKETS = 64

_KEYS_PER_BUCKET = 1 << 20
_COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)


def pack(*batches: pa.RecordBatch) -> bytes:
    """Serialize record batches into a single compressed Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    for batch in batches:
        with pa.ipc.new_stream(sink, batch.schema, options=_COMPRESSED) as writer:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(content: bytes) -> list[pa.RecordBatch]:
    """Deserialize the record batches written by `pack`."""
    source, batches = pa.BufferReader(content), []
    while source.tell() < len(content):
        batches.extend(
            pa.ipc.open_stream(source, options=pa.ipc.IpcReadOptions(use_threads=False))
        )
    return batches


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they can be large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


class Blocks:
    """Rows with a binary `text` column, materialized as a `block` ID and packed `content` per block.

    `prepare` can transform a block's rows into other record batches before serialization. A text
    longer than `block_bytes` gets its own block.
    """

    def __init__(
        self,
        df: DataFrame,
        keep: Store,
        block_bytes: int = BLOCK_BYTES,
        prepare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
            batch
        ],
    ):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_slices(batches, block_bytes):
                size = len(flatten(chunk["text"])[0])
                yield pa.record_batch(
                    {"size": [size], "content": [pack(*prepare(chunk))]}
                )

        packed = map_batches(df, pack_blocks, "size long, content binary")
        stored = keep(
            packed.withColumn("block", monotonically_increasing_id()), large_rows=True
        )
        self.count, total_bytes = stored.agg(F.count("*"), F.sum("size")).first()
        self.text_bytes = total_bytes or 0
        self.table = stored.select("block", "content")
        self._schema = df.schema

    def with_mail(self, messages: DataFrame) -> DataFrame:
        """Join each block to its messages, collected in the array column `mail`."""
        message = struct(*(name for name in messages.columns if name != "block"))
        messages_by_block = messages.groupBy("block").agg(
            collect_list(message).alias("mail")
        )
        joined = self.table.join(messages_by_block.hint("merge"), "block", "left")
        return joined.withColumn("mail", coalesce("mail", array()))

    def with_results(
        self, messages: DataFrame, compute: Callable, types: dict[str, str]
    ) -> DataFrame:
        """Return the fields of the `row` struct plus the columns from `compute(messages, *tables)`."""

        def compute_results(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                tables = unpack(block["content"])
                results = compute(block["mail"], *tables)
                yield pa.record_batch([tables[0]["row"], *results], ["row", *types])

        result_schema = StructType.fromDDL(
            ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        )
        schema = StructType([self._schema["row"], *result_schema])
        return unwrap_row(
            map_batches(self.with_mail(messages), compute_results, schema), *types
        )


def map_buckets(
    df: DataFrame, function: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Group rows by `bucket` and apply `function`, which maps each group to record batches."""

    def apply_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_batches_by_key(batches, "bucket"), itemgetter(0)):
            yield from function(pa.Table.from_batches([batch for _, batch in group]))

    return map_batches(
        df.repartition("bucket").sortWithinPartitions("bucket"),
        apply_per_bucket,
        schema,
    )


def pack_messages(
    destinations: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return the distinct destinations and, for each column, one binary payload per destination."""
    # Narrow integer types use radix sort, which is several times faster.
    narrow_dtype = np.min_scalar_type(destinations.max(initial=0))
    order = np.argsort(destinations.astype(narrow_dtype), kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(destinations[order])), len(order))
    packed = {
        name: unflatten(col[order], bounds * col.itemsize)
        for name, col in columns.items()
    }
    return destinations[order[bounds[:-1]]].astype(np.int64), packed


def unpack_messages(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of binary payloads into its entries and their source row indices."""
    data, offsets = flatten(column)
    entries = np.frombuffer(data.tobytes(), dtype)
    return entries, segment_ids(np.diff(offsets) // entries.itemsize)


def read_message_column(
    messages: list[dict], name: str, dtype: DTypeLike
) -> np.ndarray:
    """Decode one column from all of a block's messages into a single array."""
    return np.frombuffer(b"".join(message[name] for message in messages), dtype)


@dataclass(frozen=True)
class KeyCounter:
    """Counts 64-bit hash keys across all blocks, with buckets sized for about `expected_keys` keys.

    Only totals of `at_least` or more are reported. A 32-bit `key_type` halves the shuffle size, but
    about one key in 4,000 collides and shares its total with another. Totals are never undercounted
    and are consistent across blocks.
    """

    expected_keys: int
    at_least: int
    key_type: type = np.uint64

    def count(self, blocks: Blocks, get_key_counts: Callable[..., tuple]) -> DataFrame:
        """Sum each block's distinct key counts from `get_key_counts` and return totals as messages.

        The `new_keys` column sums to the number of distinct keys reported.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                keys, counts = get_key_counts(*unpack(row["content"]))
                entries = {
                    "keys": keys.astype(self.key_type),
                    "counts": counts.astype(np.uint32),
                }
                buckets, packed = pack_messages(self._buckets(keys), **entries)
                block_ids = np.full(len(buckets), row["block"])
                yield pa.record_batch({"bucket": buckets, "block": block_ids, **packed})

        schema = "bucket long, block long, keys binary, counts binary"
        requests = map_batches(blocks.table, build_requests, schema)
        return map_buckets(requests, self._answer, f"{schema}, new_keys long")

    def totals(self, keys: np.ndarray, messages: list[dict]) -> np.ndarray:
        """Look up the global count of each key in a block; unreported keys get `at_least - 1`."""
        reported_keys = read_message_column(messages, "keys", self.key_type)
        sizes = [len(message["keys"]) // reported_keys.itemsize for message in messages]
        buckets = np.repeat(
            np.array([message["bucket"] for message in messages], np.uint64), sizes
        )
        lookup_keys = self._buckets(keys) << np.uint64(32) ^ keys.astype(self.key_type)
        indices = pc.index_in(
            lookup_keys, pa.array(buckets << np.uint64(32) ^ reported_keys)
        )
        counts = np.append(
            read_message_column(messages, "counts", np.int64), self.at_least - 1
        )
        return counts[indices.fill_null(-1).to_numpy()]

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        num_buckets = np.uint64(self.expected_keys // _KEYS_PER_BUCKET + MIN_BUCKETS)
        return (keys >> np.uint64(32)) * num_buckets >> np.uint64(32)

    def _answer(self, requests: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, source_rows = unpack_messages(requests["keys"], self.key_type)
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            key_ids, unpack_messages(requests["counts"], np.uint32)[0]
        ).astype(np.int64)
        is_reported = totals >= self.at_least
        indices = np.flatnonzero(is_reported[key_ids])
        rows, packed = pack_messages(
            source_rows[indices], keys=keys[indices], counts=totals[key_ids[indices]]
        )
        packed["new_keys"] = (np.arange(len(rows)) == 0) * is_reported.sum()
        routing_columns = {
            name: requests[name].to_numpy()[rows] for name in ("bucket", "block")
        }
        yield pa.record_batch({**routing_columns, **packed})
