"""Shuffle billions of small integer records as compressed blocks instead of individual rows.

One row per word would make the shuffle several times larger than the corpus. Instead, each task groups its records by
shard and emits one packed block (the ``parcel`` column) per shard; ``groupBy`` then gathers each shard's blocks.
Records are stored as the columns of an int64 matrix.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from moodmill.llm.batches import find_run_starts, mix64

PACKED_BLOCK_SCHEMA = "shard long, parcel binary"
# Maximum number of destinations per task, which keeps blocks large regardless of the shard count.
FAN_OUT = 512

# Values are stored in three bytes. These two escape codes mark a wider value and a repeat of the previous wide value.
_WIDE, _WIDE_AGAIN = 2**24 - 2, 2**24 - 1
_HEADER_FORMAT = "<iii?"


def pack(records: np.ndarray) -> bytes:
    """Compress a record matrix. Each byte plane of each field gets its own zstd block, as they differ in entropy.

    The first field is delta-encoded if it is sorted.
    """
    encoded = np.array(records, np.int64, order="C")
    is_sorted = (records[0, 1:] >= records[0, :-1]).all()
    if is_sorted:
        encoded[0, 1:] -= records[0, :-1]
    values = encoded.view(np.uint64).ravel()
    codes = np.minimum(values, _WIDE).astype("<u4")
    codes[1:] += (codes[1:] == _WIDE) & (values[1:] == values[:-1])
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=3 * len(codes))
    planes = codes.view(np.uint8).reshape(*records.shape, 4).transpose(0, 2, 1)[:, :3]
    compressed_planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for field in planes
        for plane in field
    ]
    wide_values = values[codes == _WIDE]
    header = struct.pack(_HEADER_FORMAT, *records.shape, len(wide_values), is_sorted)
    return b"".join(
        [header, wide_values.tobytes(), *compressed_planes, compressor.flush()]
    )


def unpack(parcel: bytes) -> np.ndarray:
    n_fields, n_records, n_wide, is_sorted = struct.unpack_from(_HEADER_FORMAT, parcel)
    wide_values = np.frombuffer(parcel, "<i8", n_wide, struct.calcsize(_HEADER_FORMAT))
    planes = np.frombuffer(
        zstandard.decompress(
            parcel[struct.calcsize(_HEADER_FORMAT) + wide_values.nbytes :]
        ),
        np.uint8,
    )
    planes = planes.reshape(n_fields, 3, n_records)
    values = (
        planes[:, 0]
        | planes[:, 1].astype(np.int32) << 8
        | planes[:, 2].astype(np.int32) << 16
    ).astype(np.int64)
    is_wide = values >= _WIDE
    values[is_wide] = wide_values[np.cumsum(values[is_wide] == _WIDE) - 1]
    if is_sorted:
        values[0] = values[0].cumsum()
    return values


def unpack_each(blocks: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (unpack(block.as_py()) for block in blocks["parcel"])


def unpack_all(blocks: pa.Table, n_fields: int) -> np.ndarray:
    """Unpack zero or more blocks into a single record matrix."""
    return np.concatenate(
        [np.empty((n_fields, 0), np.int64), *unpack_each(blocks)], axis=1
    )


def _pack_by_shard(shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    packed = list(map(pack, np.split(records.take(order, axis=1), starts, axis=1)[1:]))
    return pa.record_batch(
        {"shard": shard_ids[order[starts]], "parcel": pa.array(packed, pa.binary())}
    )


@dataclass(frozen=True)
class Shards:
    """Routes records to ``base ** digits`` shards, using one shuffle per digit of the shard id."""

    base: int
    digits: int

    @classmethod
    def for_records(
        cls, spark: SparkSession, n_records: int, per_shard: int
    ) -> "Shards":
        min_shards = max(
            math.ceil(n_records / per_shard),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            2,
        )
        digits = math.ceil(math.log(min_shards, FAN_OUT))
        return cls(math.ceil(min_shards ** (1 / digits)), digits)

    @property
    def count(self) -> int:
        return self.base**self.digits

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each 64-bit key."""
        return (mix64(keys.view(np.uint64)) % self.count).view(np.int64)

    def _forward(
        self, origin: int, shard_ids: np.ndarray, records: np.ndarray, digit: int
    ) -> pa.RecordBatch:
        """Pack records for the next hop, whose id has the target shard's low digits and the origin's high digits."""
        modulus = self.base**digit
        next_hops = origin % self.count // modulus * modulus + shard_ids % modulus
        return _pack_by_shard(
            next_hops,
            records if digit == self.digits else np.vstack([shard_ids, records]),
        )

    def send(self, shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``PACKED_BLOCK_SCHEMA`` rows for the first shuffle. Must be called inside a Spark task."""
        return self._forward(
            TaskContext.get().partitionId() * self.base, shard_ids, records, 1
        )

    def delivered(self, blocks_df: DataFrame) -> DataFrame:
        """Route ``send`` output to its target shards, as ``PACKED_BLOCK_SCHEMA`` rows ready to group by shard."""

        def make_forwarder(digit: int):
            def forward(blocks: pa.Table) -> pa.Table:
                records = np.concatenate(list(unpack_each(blocks)), axis=1)
                return pa.table(
                    self._forward(
                        blocks["shard"][0].as_py(), records[0], records[1:], digit
                    )
                )

            return forward

        for digit in range(2, self.digits + 1):
            blocks_df = blocks_df.groupBy("shard").applyInArrow(
                make_forwarder(digit), PACKED_BLOCK_SCHEMA
            )
        return blocks_df
