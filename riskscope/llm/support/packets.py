"""Shuffle billions of small numeric records as packed binary columns instead of individual rows.

One Spark row per word would take several times the size of the corpus. Instead, the records that
one task sends to one group are serialised into a single row, called a packet.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskscope.llm.support.arrays import run_bounds
from riskscope.llm.support.tasks import group_round_robin

PACKET_SCHEMA = "route long, size long, fields array<binary>"
FAN_OUT = 1024


def pack(routes: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Build one packet per route, downcasting each column to the smallest unsigned dtype."""
    order = np.argsort(_downcast_unsigned(routes), kind="stable")
    routes, columns = routes[order], [
        _downcast_unsigned(column)[order] for column in columns
    ]
    bounds = run_bounds(routes)
    spans = pairwise(bounds.tolist())
    fields = [
        [column[start:end].tobytes() for column in columns] for start, end in spans
    ]
    return pa.table(
        {
            "route": routes[bounds[:-1]].astype(np.int64),
            "size": np.diff(bounds),
            "fields": pa.array(fields, pa.list_(pa.binary())),
        }
    )


def unpack(
    packets: pa.Table | pa.RecordBatch, dtypes: Sequence[str]
) -> list[np.ndarray]:
    """Deserialise the leading columns of the packets into one array per entry in ``dtypes``."""
    sizes = packets["size"].to_pylist()
    columns = [np.empty(sum(sizes), dtype) for dtype in dtypes]
    start = 0
    for size, fields in zip(sizes, packets["fields"], strict=True):
        for column, field in zip(columns, fields.as_py(), strict=False):
            column[start : start + size] = np.frombuffer(
                field, f"u{len(field) // size}"
            )
        start += size
    return columns


@dataclass(frozen=True)
class ShuffleGroups:
    """A partitioner that routes records to ``count`` groups.

    Each task writes at most ``fan_out`` packets. With more groups than that, records are routed
    through a multi-stage shuffle, so packets stay large regardless of corpus size.
    """

    count: int
    fan_out: int = FAN_OUT

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a group id using its lower 32 bits."""
        return ((hashes & 0xFFFFFFFF) * np.uint64(self.count)) >> 32

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the lower 32 bits of each hash with its group id.

        Within a group, only the upper 32 bits need to be shuffled. Group size is bounded, so the
        collision rate does not grow with the corpus.
        """
        return hashes >> 32 << 32 | self.of(hashes)

    def send(self, group_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack records into packets routed to their target groups."""
        return pack(group_ids // self._first_span(), [*columns, group_ids])

    def send_short(self, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Route records by shortened key, storing its upper 32 bits as the first column."""
        return self.send(keys & 0xFFFFFFFF, keys >> 32, *columns)

    def gather(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets and group them by target group."""
        span = self._first_span()
        while span > 1:
            # Key on partition id, not content: a retried task may pack its records differently.
            relays = packets.withColumn("relay", F.spark_partition_id() % span)
            span //= self.fan_out
            packets = relays.groupBy("route", "relay").applyInArrow(
                _make_forwarder(span), PACKET_SCHEMA
            )
        return group_round_robin(packets, F.col("route"))

    def _first_span(self) -> int:
        """Return the number of consecutive groups that share a route in the first shuffle."""
        span = 1
        while span * self.fan_out < self.count:
            span *= self.fan_out
        return span


def _make_forwarder(span: int):
    def forward(packets: pa.Table) -> pa.Table:
        columns = unpack(packets, ["u8"] * len(packets["fields"][0]))
        return pack(columns[-1] // span, columns)

    return forward


def _downcast_unsigned(column: np.ndarray) -> np.ndarray:
    unsigned = column.view(f"u{column.itemsize}")
    return unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)), copy=False)
