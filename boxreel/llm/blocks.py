"""Join each document's keys to corpus-wide data without shuffling one row per key.

A corpus has hundreds of n-grams or anchors per document, and exploding them would shuffle many
times its size. Instead, documents are hash-partitioned into blocks of bounded size. Each block
requests each of its distinct keys once, and the shard that owns the key sends back a response.
Tasks exchange data as packets: single rows of arrays. Even a key that occurs in a third of the
corpus reaches its shard only once per block, so there are no hot keys.

Blocks and packets depend only on row contents or materialized ids, so failed tasks are safe to retry.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxreel.functions.frames import aggregate, derive, project
from boxreel.llm.arrays import as_binary, as_lists, get_byte_buffer, numbers, find_runs
from boxreel.llm.scratch import settle, materialize_bucketed
from boxreel.runtime import get_shuffle_partitions

_MIN_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 64
_MAX_BLOCKS_PER_TASK = 16
_ROWS_PER_BATCH = 16
_ROW_HASH = "xxhash64(doc_id, text)"

Columns = Mapping[str, np.ndarray | pa.Array]


def packet_schema(**kinds: str) -> str:
    """Return the DDL schema for packets whose arrays have the given element types."""
    return ", ".join(
        [
            "target int",
            "origin int",
            *(f"{name} array<{dtype}>" for name, dtype in kinds.items()),
        ]
    )


def document_schema(rows: DataFrame, **kinds: str) -> str:
    """Return the DDL schema of ``rows`` without ``text``, followed by columns of the given types."""
    return ", ".join(map(" ".join, {**dict(rows.drop("text").dtypes), **kinds}.items()))


def argsort_by_target(targets: np.ndarray) -> np.ndarray:
    """Return the row order of ``build_packets`` and its responses. Downcasting enables radix sort."""
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )


def build_packets(
    origin: int, targets: np.ndarray, **columns: np.ndarray | pa.Array
) -> Columns:
    """Group the rows of ``columns`` into one packet per target, preserving their order."""
    order = argsort_by_target(targets)
    starts, lengths = find_runs(targets[order])
    rows = pa.table(columns).take(order)
    list_columns = {
        name: as_lists(rows[name].combine_chunks(), lengths) for name in columns
    }
    return {
        "target": targets[order[starts]],
        "origin": np.full(len(starts), origin),
        **list_columns,
    }


@dataclass(frozen=True)
class Inbox:
    """The packets received by one block or shard. ``number`` is its index and ``peers`` is the total count."""

    number: int
    peers: int
    rows: pa.Table

    def open(self, *names: str) -> pa.Table:
        """Flatten the packets that contain these columns into rows, tagged with and sorted by ``origin``."""
        packets = self.rows.select(["origin", *names]).drop_null().sort_by("origin")
        origins = np.repeat(
            numbers(packets["origin"]), numbers(pc.list_value_length(packets[names[0]]))
        )
        return pa.table(
            {
                "origin": origins,
                **{name: packets[name].combine_chunks().flatten() for name in names},
            }
        )

    def owner_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition signed 64-bit hashes across peers, so responses to sorted hashes come back sorted."""
        return ((hashes >> 32) + 2**31) * self.peers >> 32


def _parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield document packets. Compressing each packet's texts together halves their shuffle size."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        targets = numbers(batch["target"])
        order = np.argsort(targets, kind="stable")
        groups = (
            order[start : start + length]
            for start, length in zip(*find_runs(targets[order]))
        )
        compressed = [
            codec.compress(get_byte_buffer(batch["text"].take(rows))[0], asbytes=True)
            for rows in groups
        ]
        metadata = {
            name: batch[name]
            for name in batch.column_names
            if name not in ("target", "text")
        }
        yield {
            **build_packets(
                0, targets, text_bytes=pc.binary_length(batch["text"]), **metadata
            ),
            "zipped": compressed,
        }


def _unpack_documents(packets: pa.Table) -> pa.RecordBatch:
    codec, text_chunks = pa.Codec("zstd"), []
    for compressed, sizes in zip(packets["zipped"], packets["text_bytes"]):
        sizes = numbers(sizes.values)
        text_chunks.append(
            as_binary(codec.decompress(compressed.as_buffer(), int(sizes.sum())), sizes)
        )
    metadata = packets.drop_columns(["target", "origin", "text_bytes", "zipped"])
    columns = {name: pc.list_flatten(metadata[name]) for name in metadata.column_names}
    documents = pa.table({**columns, "text": pa.chunked_array(text_chunks)})
    return (
        documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def _make_table_builder(columns: str) -> Callable[[Columns], pa.Table]:
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def build_table(result: Columns) -> pa.Table:
        table = pa.table({name: result[name] for name in schema.names}).cast(schema)
        pa.default_memory_pool().release_unused()
        return table

    return build_table


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack rows into packets by ``target``. A grouped task reads packets many times faster than individual rows."""
    columns = packet_schema(**dict(rows.drop("target").dtypes))
    build_table = _make_table_builder(columns)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = {
                name: batch[name] for name in batch.column_names if name != "target"
            }
            yield from build_table(
                build_packets(0, numbers(batch["target"]), **payload)
            ).to_batches()

    return rows.mapInArrow(pack_batches, columns)


def expand_rows(
    rows: DataFrame, expand: Callable[[pa.StructScalar], Iterable[dict]], columns: str
) -> DataFrame:
    """Flat-map ``expand`` over rows that each hold an entire group of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_struct_array()
            for result in expand(row)
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(results, _ROWS_PER_BATCH)
        )

    return rows.mapInArrow(expand_batches, columns)


def _measure_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the most bytes added by the duplicates of any one row."""
    row_sizes = project(
        rows, hash=_ROW_HASH, size=f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L"
    )
    sizes_by_hash = aggregate(
        row_sizes, ["hash"], total="sum(size)", repeats="sum(size) - max(size)"
    )
    return tuple(
        aggregate(
            sizes_by_hash, [], size="nvl(sum(total), 1)", crowd="nvl(max(repeats), 0)"
        ).first()
    )


class Shards:
    """``count`` logical partitions that packets are routed to. Each task processes a few of them sequentially."""

    def __init__(self, count: int, parallelism: int):
        self.count = count
        self.tasks = math.ceil(
            count / min(max(count // parallelism, 1), _MAX_BLOCKS_PER_TASK)
        )

    def _delivered(self, packets: DataFrame):
        return packets.repartitionById(self.tasks, "target").groupBy("target")

    def in_shards(
        self, func: Callable[[Inbox], Columns], columns: str, requests: DataFrame
    ) -> DataFrame:
        """Group ``requests`` by ``target`` and apply ``func`` to each group."""
        build_table = _make_table_builder(columns)
        count = self.count

        def process_shard(received: pa.Table) -> pa.Table:
            return build_table(
                func(Inbox(received["target"][0].as_py(), count, received))
            )

        return self._delivered(requests).applyInArrow(process_shard, columns)


class Blocks(Shards):
    """Rows with a ``doc_id`` and a non-null ``text``, hash-partitioned into blocks of about ``block_bytes``.

    A small corpus gets smaller blocks, down to ``least_bytes``, to keep all cores busy. There are as
    many shards as blocks, so neither grows in size with the corpus. Duplicate rows share a hash, so if
    they would overflow a block, all rows are instead partitioned by a generated id and materialized.
    """

    def __init__(
        self, rows: DataFrame, block_bytes: int, least_bytes: int = _MIN_BLOCK_BYTES
    ):
        total_bytes, max_duplicate_bytes = _measure_bytes(rows)
        parallelism = min(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(total_bytes / least_bytes),
        )
        super().__init__(
            max(math.ceil(total_bytes / block_bytes), parallelism), parallelism
        )
        columns = (
            packet_schema(text_bytes="int", **dict(rows.drop("text").dtypes))
            + ", zipped binary"
        )
        build_table = _make_table_builder(columns)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packets in _parcels(batches):
                yield from build_table(packets).to_batches()

        is_skewed = max_duplicate_bytes > total_bytes / self.count / 2
        hash_expr = (
            "xxhash64(monotonically_increasing_id())" if is_skewed else _ROW_HASH
        )
        assigned = derive(
            rows, target=f"int(pmod({hash_expr}, {self.count}))", text="binary(text)"
        )
        self._parcels = self._delivered(
            (settle(assigned) if is_skewed else assigned).mapInArrow(
                pack_batches, columns
            )
        )

    def in_blocks(
        self,
        func: Callable[[pa.RecordBatch, Inbox], Columns],
        columns: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents (sorted by id, with binary text) and its ``responses``."""
        build_table = _make_table_builder(columns)
        count = self.count

        def process_block(packets: pa.Table, received: pa.Table) -> pa.Table:
            return build_table(
                func(
                    _unpack_documents(packets),
                    Inbox(packets["target"][0].as_py(), count, received),
                )
            )

        def process_without_responses(packets: pa.Table) -> pa.Table:
            return process_block(packets, pa.table({}))

        if responses is None:
            return self._parcels.applyInArrow(process_without_responses, columns)
        return self._parcels.cogroup(self._delivered(responses)).applyInArrow(
            process_block, columns
        )

    def totals(
        self, count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Return response packets with the corpus-wide ``total`` for the sorted hashes that each block counts."""

        def build_requests(documents: pa.RecordBatch, block: Inbox) -> Columns:
            keys, counts = count_keys(documents)
            return build_packets(block.number, block.owner_of(keys), key=keys, n=counts)

        def sum_counts(shard: Inbox) -> Columns:
            origins, keys, counts = map(numbers, shard.open("key", "n").columns)
            _, key_indices = np.unique(keys, return_inverse=True)
            totals = np.minimum(np.bincount(key_indices, counts), 2**31 - 1).astype(
                np.int32
            )
            return build_packets(shard.number, origins, total=totals[key_indices])

        requests = self.in_blocks(build_requests, packet_schema(key="bigint", n="int"))
        return self.in_shards(sum_counts, packet_schema(total="int"), requests)


class StoredBlocks:
    """One large materialized row per block, bucketed by ``target``. Each pass shuffles only the packets it sends."""

    def __init__(self, blocks: Blocks, rows: DataFrame):
        self._count = blocks.count
        self.rows = materialize_bucketed(rows, "target", blocks.tasks)

    def visit(
        self,
        func: Callable[[pa.StructScalar, Inbox], Iterable[Columns]],
        columns: str,
        packets: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each stored block and its ``packets``. Columns missing from a result are null."""
        schema = to_arrow_schema(StructType.fromDDL(columns))
        count = self._count

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            results = func(
                block.to_struct_array()[0],
                Inbox(block["target"][0].as_py(), count, received),
            )
            tables = [
                pa.table(result).cast(pa.schema(map(schema.field, result)))
                for result in results
            ]
            return pa.concat_tables(
                [schema.empty_table(), *tables], promote_options="default"
            )

        return (
            self.rows.groupBy("target")
            .cogroup(packets.groupBy("target"))
            .applyInArrow(process_block, columns)
        )
