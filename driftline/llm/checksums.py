"""Vectorised masked CRC-32C checksums, as used in TFRecord framing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 64


def _build_position_tables() -> np.ndarray:
    """Build one lookup table per position in a block, mapping each byte to its contribution to the remainder."""
    base_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        base_table = (base_table >> 1) ^ ((base_table & 1) * np.uint32(_POLYNOMIAL))
    tables = [base_table]
    while len(tables) < _BLOCK_BYTES:
        tables.append(base_table[tables[-1] & 0xFF] ^ (tables[-1] >> 8))
    return np.array(tables[::-1])


_POSITION_TABLES = _build_position_tables()

# These four bytes take a zeroed register to all ones, the CRC-32C initial value.
_INIT_PREFIX = bytes.fromhex("54641f64")


def _advance_remainders(remainders: np.ndarray, tables: np.ndarray) -> np.ndarray:
    crc0, crc1, crc2, crc3 = (tables[i][(remainders >> 8 * i) & 0xFF] for i in range(4))
    return crc0 ^ crc1 ^ crc2 ^ crc3


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    A zero-initialised CRC is linear and ignores leading zeros, so messages are left-padded to whole blocks and all
    blocks are reduced at once. Each remainder is then advanced over the remaining blocks of its message by
    repeated squaring.
    """
    counts = np.array(
        [
            (len(message) + len(_INIT_PREFIX) - 1) // _BLOCK_BYTES + 1
            for message in messages
        ],
        np.int64,
    )
    padded = b"".join(
        (_INIT_PREFIX + message).rjust(n * _BLOCK_BYTES, b"\0")
        for message, n in zip(messages, counts.tolist())
    )
    remainders = np.zeros(counts.sum(), np.uint32)
    for table, column in zip(
        _POSITION_TABLES, np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).T
    ):
        remainders ^= table.take(column)

    end_offsets = np.cumsum(counts)
    remaining_blocks = np.repeat(end_offsets, counts) - 1 - np.arange(len(remainders))
    tables = _POSITION_TABLES[:4]
    while remaining_blocks.any():
        is_odd = remaining_blocks % 2 == 1
        remainders[is_odd] = _advance_remainders(remainders[is_odd], tables)
        remaining_blocks = remaining_blocks // 2
        tables = _advance_remainders(tables, tables)
    return ~np.bitwise_xor.reduceat(remainders, end_offsets - counts)


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute masked (rotated and offset) checksums, which stay reliable for messages with embedded checksums."""
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)).tolist()
