"""Range asymmetric numeral system for token ids, on many interleaved lanes.

One frequency table serves many blocks. A block deals its symbols over lanes,
each with a state of its own, so that numpy codes a symbol of every lane in one
step. All lanes share one stream of 32-bit words. At regular steps a checkpoint
keeps the states and the place in the stream, from which decoding can start.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 20
LOWEST = 1 << 31
LANES = 4096
CHECKPOINT_STEPS = 128
HEAD = 5

_U = np.uint64


class FrequencyTable:
    """How often each symbol comes, scaled to ``2 ** SCALE``; every symbol that occurs gets a share."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols, self.shares = symbols.astype(np.uint32), shares.astype(np.uint32)
        self.first = np.concatenate([[0], np.cumsum(self.shares[:-1], dtype=np.uint64)]).astype(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        symbols, counts = np.unique(ids, return_counts=True)
        if len(symbols) > 1 << SCALE:
            raise ValueError("more different symbols than the table has room for")
        shares = np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum()))
        excess = int(shares.sum()) - (1 << SCALE)
        # What rounding left over goes to, or comes from, the most frequent symbols.
        for k in np.argsort(-shares, kind="stable"):
            change = max(-excess, 1 - int(shares[k]))
            shares[k] += change
            excess += change
            if not excess:
                break
        return cls(symbols, shares)

    def to_bytes(self) -> bytes:
        return np.stack([self.symbols, self.shares]).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Symbols to bytes: head, checkpoints, word stream.

    The head has the counts of symbols, lanes, checkpoints and words, and the
    CRC-32 of the symbols as little-endian 32-bit numbers.
    """
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    steps = -(-len(ids) // lanes)
    places = np.searchsorted(table.symbols, ids)
    share, first = table.shares[places].astype(np.uint64), table.first[places]
    state = np.full(lanes, LOWEST, np.uint64)
    chunks, checkpoints, written = [], [], 0
    for step in range(steps - 1, -1, -1):
        part = slice(step * lanes, min(len(ids), (step + 1) * lanes))
        x, f = state[: part.stop - part.start], share[part]
        full = x >= f << _U(63 - SCALE)
        chunks.append((x[full] & _U(0xFFFFFFFF)).astype("<u4"))
        written += len(chunks[-1])
        x = np.where(full, x >> _U(32), x)
        whole = x // f
        state[: part.stop - part.start] = (whole << _U(SCALE)) + (x - whole * f) + first[part]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, state.copy()))
    checkpoints.reverse()
    head = np.array([len(ids), lanes, len(checkpoints), written, zlib.crc32(ids.astype("<u4").tobytes())], "<u8")
    places = np.array([written - at for at, _ in checkpoints], "<u8")
    return b"".join([
        head.tobytes(), places.tobytes(), *[s.astype("<u8").tobytes() for _, s in checkpoints],
        *[chunk.tobytes() for chunk in reversed(chunks)],
    ])


def decode_block(data: bytes, table: FrequencyTable, start: int = 0, end: int | None = None) -> np.ndarray:
    """Symbols ``start`` to ``end`` of a block, decoded from the checkpoint before them.

    A whole block is held against its checksum.
    """
    count, lanes, marks, written, checksum = (int(x) for x in np.frombuffer(data, "<u8", HEAD))
    end = count if end is None else min(end, count)
    if start >= end:
        return np.zeros(0, np.uint32)
    mark = start // lanes // CHECKPOINT_STEPS
    offset = 8 * (HEAD + marks)
    place = int(np.frombuffer(data, "<u8", marks, 8 * HEAD)[mark])
    state = np.frombuffer(data, "<u8", lanes, offset + 8 * lanes * mark).astype(np.uint64)
    stream = np.frombuffer(data, "<u4", written, offset + 8 * lanes * marks)
    symbol_at = np.repeat(np.arange(len(table.shares), dtype=np.uint32), table.shares)
    shares = table.shares.astype(np.uint64)
    begin = mark * CHECKPOINT_STEPS * lanes
    out = np.empty(end - begin, np.uint32)
    for at in range(begin, end, lanes):
        width = min(lanes, count - at)
        x = state[:width]
        slot = x & _U((1 << SCALE) - 1)
        symbol = symbol_at[slot]
        x = shares[symbol] * (x >> _U(SCALE)) + slot - table.first[symbol]
        low = np.flatnonzero(x < _U(LOWEST))
        x[low] = (x[low] << _U(32)) | stream[place : place + len(low)]
        place += len(low)
        state[:width] = x
        out[at - begin : at - begin + width] = symbol[: end - at]
    ids = table.symbols[out]
    # Decoding undoes encoding, so all lanes end as they began.
    if start == 0 and end == count and ((state != LOWEST).any() or zlib.crc32(ids.astype("<u4").tobytes()) != checksum):
        raise ValueError("a block does not match its checksum")
    return ids[start - begin :]
