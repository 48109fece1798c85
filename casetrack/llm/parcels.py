"""Pack small fixed-width records into binary payloads for shuffling.

A job that shuffles one row per word of a corpus would spend most of its time on per-row overhead.
Instead, each task packs all records with the same destination into a single binary value.
"""

import numpy as np
import pyarrow as pa

from casetrack.llm.arrays import run_start_mask
from casetrack.llm.texts import Texts

PAYLOAD_SCHEMA = "part int, records binary"


def hash_to_partition(
    hashes: np.ndarray, num_partitions: np.ndarray | int
) -> np.ndarray:
    """Map 64-bit hashes uniformly to partition ids below `num_partitions`, preserving order."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_partitions >> 32


def pack_by_partition(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty partition, with its records packed in input order."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order].astype(np.int32)
    run_starts = np.flatnonzero(run_start_mask(partition_ids))
    payloads = pack(records.take(order), np.append(run_starts, len(partition_ids)))
    return pa.record_batch({"part": partition_ids[run_starts], "records": payloads})


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary column whose value i holds `records[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * records.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets of a binary column; the inverse of `pack`."""
    values = Texts.of(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return values.data.view(dtype), values.bounds // dtype.itemsize


def columns_to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from columns given in field order."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records
