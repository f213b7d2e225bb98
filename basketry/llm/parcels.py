"""Serialize small fixed-width records into binary messages, a few hundred per row, for shuffling between tasks.

Spark's per-row cost to shuffle, store and convert is nearly independent of row size, and far exceeds a record copy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "address int, parcel binary"
RECORDS_PER_MESSAGE = 256
RECORDS_PER_BATCH = 1 << 16


def make_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. Any column but the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def serialize_records(
    records: np.ndarray, addresses: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `MESSAGE_SCHEMA` rows, each row holding records for one destination address in input order."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    for start in range(0, len(order), RECORDS_PER_BATCH):
        batch_indices = order[start : start + RECORDS_PER_BATCH]
        sorted_addresses = addresses[batch_indices].astype(np.int32)
        is_message_start = np.diff(sorted_addresses, prepend=-1) > 0
        is_message_start[::RECORDS_PER_MESSAGE] = True
        message_starts = np.flatnonzero(is_message_start)
        offsets = (
            np.append(message_starts, len(batch_indices)) * records.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records.take(batch_indices).view(np.uint8)),
        ]
        payloads = pa.Array.from_buffers(pa.binary(), len(message_starts), buffers)
        yield pa.record_batch(
            {"address": sorted_addresses[message_starts], "parcel": payloads}
        )


def deserialize_records(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Decode all non-null message payloads into one structured array."""
    return np.frombuffer(
        b"".join(payloads.drop_null().to_numpy(zero_copy_only=False)), dtype
    )
