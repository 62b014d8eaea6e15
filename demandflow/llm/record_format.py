"""Binary format of a token record. All numbers are little-endian.

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 document id, uint8 has-id flag, uint8 bytes per token id, token ids
    uint32  masked CRC-32 of the payload

Token ids are stored as uint16 if every id in the record fits, and as uint32 otherwise.
"""

import struct
import zlib

import numpy as np

from demandflow.errors import DemandflowError

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_METADATA_FORMAT = "<q?B"
# The conventional masking constant that record formats add to the rotated CRC.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(DemandflowError):
    """Raised when a record is truncated or fails checksum verification."""


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return a CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    token_width = 2 if ids.max(initial=0) < 2**16 else 4
    metadata = struct.pack(
        _METADATA_FORMAT, doc_id or 0, doc_id is not None, token_width
    )
    payload = metadata + ids.astype(f"<u{token_width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_records(data: bytes) -> list[tuple[int | None, np.ndarray]]:
    """Decode a buffer of complete records into (document id, token ids) pairs."""
    records, remaining = [], memoryview(data)
    while remaining:
        length = int.from_bytes(_verify_checksum(remaining, _LENGTH_BYTES), "little")
        payload = _verify_checksum(remaining[_HEADER_BYTES:], length)
        doc_id, has_id, token_width = struct.unpack_from(_METADATA_FORMAT, payload)
        ids = np.frombuffer(
            payload[struct.calcsize(_METADATA_FORMAT) :], f"<u{token_width}"
        )
        records.append((doc_id if has_id else None, ids))
        remaining = remaining[_HEADER_BYTES + length + _CHECKSUM_BYTES :]
    return records


def _verify_checksum(data: memoryview, size: int) -> memoryview:
    if data[size : size + _CHECKSUM_BYTES] != masked_checksum(data[:size]):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return data[:size]
