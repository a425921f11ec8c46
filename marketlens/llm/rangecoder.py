"""Context-mixing range coder for blocks of token ids.

Three orders predict each id: the id that most often follows the same two ids, the one that
most often follows the same one, and the frequencies of ids. How often each of the first two
is right at the confidence that both have mixes the three into one distribution, and a range
coder spends on the id what that distribution makes of it. The orders are learnt from all ids
and kept once beside their blocks. Given these, blocks are read alone, and many are coded side
by side, one id of each at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import astuple, dataclass

import numpy as np

BLOCK = 1024
#: Pairs of ids share this many guesses of what comes next.
SLOTS = 1 << 16
#: Bits of an id's rank by frequency. Above them, guesses hold their confidence.
RANK = 20
MOST_IDS = 2**RANK - 1
#: A guess that was right less often than this isn't kept.
LEAST_HITS = 3
#: Confidences run from 0, for no guess, to 15.
LEVELS = 16
#: The odds of the orders add up to 2**ODDS.
ODDS = 16
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
U = np.uint64


def slots(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where the guess for what follows two ids is."""
    return (last * np.int32(-1640531535) + before * np.int32(-2048144777) >> 14) & np.int32(SLOTS - 1)


def guesses(context: np.ndarray, now: np.ndarray, size: int) -> np.ndarray:
    """For each context the rank that follows it most often, with the confidence in it."""
    found = np.zeros(size, dtype=np.int32)
    pairs = np.sort(context.astype(np.int64) << RANK | now)
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    hits, pairs = np.diff(np.r_[first, len(pairs)]), pairs[first]
    contexts = pairs >> RANK
    own = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
    best = np.maximum.reduceat(hits << RANK | pairs & MOST_IDS, own)
    level = 1 + (best >> RANK) * (LEVELS - 2) // np.add.reduceat(hits, own)
    found[contexts[own]] = np.where(best >> RANK < LEAST_HITS, 0, level << RANK | best & MOST_IDS)
    return found


def shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers in proportion to the counts of each row that add up to 2**bits, none of them 0 where a count is not."""
    found = np.minimum(counts, 1) + counts * ((1 << bits) - counts.shape[1]) // np.maximum(counts.sum(axis=1, keepdims=True), 1)
    found[np.arange(len(found)), found.argmax(axis=1)] += (1 << bits) - found.sum(axis=1)
    return found


@dataclass
class Model:
    """What `encode` and `decode` know of the ids, which they call by their ranks."""

    by_rank: np.ndarray  # ids by falling frequency
    after_one: np.ndarray  # guesses by the last rank
    after_two: np.ndarray  # guesses by `slots`
    odds: np.ndarray  # at each pair of confidences, of the longer order, the shorter one and neither
    sizes: np.ndarray  # frequencies of the ranks that neither guesses

    def __post_init__(self) -> None:
        self.bits = int(self.sizes.sum()).bit_length() - 1
        self.starts = np.cumsum(self.sizes) - self.sizes

    def guess(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both orders' guesses and the pair of their confidences."""
        two, one = self.after_two[slots(before, last)], self.after_one[last]
        return two & MOST_IDS, one & MOST_IDS, (two >> RANK) * LEVELS + (one >> RANK)

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """How large each of the odds is, and where it begins."""
        odds = self.odds.reshape(-1, 3)
        return odds.ravel().astype(U), (np.cumsum(odds, axis=1) - odds).ravel().astype(U)

    def to_bytes(self) -> bytes:
        return b"".join(len(part).to_bytes(4, "little") + part for part in (zlib.compress(x.astype("<i4").tobytes(), 1) for x in astuple(self)))

    @classmethod
    def from_bytes(cls, data: bytes) -> Model:
        parts = []
        while data:
            end = 4 + int.from_bytes(data[:4], "little")
            parts.append(np.frombuffer(zlib.decompress(data[4:end]), dtype="<i4"))
            data = data[end:]
        return cls(*parts)


def fit(ranks: np.ndarray, by_rank: np.ndarray) -> tuple[Model, np.ndarray]:
    """The model of ``ranks`` (steps, lanes), and where the odds are that each was coded with.

    Blocks begin after rank 0, twice.
    """
    padded = np.concatenate([np.zeros((2, ranks.shape[1]), dtype=ranks.dtype), ranks])
    before, last = padded[:-2], padded[1:-1]
    model = Model(by_rank, guesses(last.ravel(), ranks.ravel(), len(by_rank)), guesses(slots(before, last).ravel(), ranks.ravel(), SLOTS),
                  np.zeros(0, dtype=np.int64), np.ones(1, dtype=np.int64))
    events = np.empty(ranks.shape, dtype=np.int16)
    for step, rank in enumerate(ranks):
        two, one, state = model.guess(before[step], last[step])
        longer = two == rank
        events[step] = state * 3 + 2 - (longer | (one == rank)) - longer
    odds = shares(np.bincount(events.ravel(), minlength=3 * LEVELS**2).reshape(-1, 3), ODDS)
    sizes = shares(np.bincount(ranks[events % 3 == 2], minlength=len(by_rank))[None], max(16, len(by_rank).bit_length() + 3))
    return Model(by_rank, model.after_one, model.after_two, odds.ravel(), sizes[0]), events


def encode(ranks: np.ndarray, by_rank: np.ndarray) -> tuple[Model, list[bytes]]:
    """The model of ``ranks`` (steps, lanes), and one byte string per column."""
    model, events = fit(ranks, by_rank)
    steps, lanes = ranks.shape
    own, first = model.ranges()
    neither = np.arange(len(own)) % 3 == 2
    starts, sizes, bits = model.starts.astype(U), model.sizes.astype(U), U(model.bits)
    low, width = np.zeros(lanes, dtype=U), np.full(lanes, 2**64 - 1, dtype=U)
    out, written = np.zeros((lanes, 3 * steps + 8), dtype=">u2"), np.zeros(lanes, dtype=np.int64)
    every = np.arange(lanes)
    for rank, event in zip(ranks, events, strict=True):
        width >>= U(ODDS)
        low += first.take(event) * width
        width *= own.take(event)
        lane = np.flatnonzero(neither.take(event))
        found, unit = rank[lane], width[lane] >> bits
        low[lane] += starts.take(found) * unit
        width[lane] = sizes.take(found) * unit
        lane = every
        while len(lane := renormal(low, width, lane)):
            out[lane, written[lane]] = low[lane] >> U(48)
            written[lane] += 1
            low[lane] <<= U(16)
            width[lane] <<= U(16)
    for _ in range(4):
        out[every, written] = low >> U(48)
        written += 1
        low <<= U(16)
    return model, [row[:n].tobytes() for row, n in zip(out, written, strict=True)]


def renormal(low: np.ndarray, width: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Those of some lanes whose next 16 bits are settled. Ranges that grow too narrow astride a bound are cut there."""
    at, size = low[among], width[among]
    ready = (at ^ (at + size)) < TOP
    narrow = (size < BOTTOM) & ~ready
    if narrow.any():
        width[among[narrow]] = (~at[narrow] + U(1)) & (BOTTOM - U(1))
        ready |= narrow
    return among[ready]


def decode(model: Model, blocks: list[bytes], steps: int) -> np.ndarray:
    """The ranks (steps, lanes) that `encode` took. Damaged blocks give wrong ones."""
    lanes, longest = len(blocks), max(map(len, blocks)) // 2 + 1
    data = np.zeros((lanes, longest), dtype=np.uint16)
    for row, block in zip(data, blocks, strict=True):
        row[:len(block) // 2] = np.frombuffer(block[:len(block) // 2 * 2], dtype=">u2")
    every = np.arange(lanes)
    data, read = data.ravel(), every * longest
    low, width, code = np.zeros(lanes, dtype=U), np.full(lanes, 2**64 - 1, dtype=U), np.zeros(lanes, dtype=U)
    for _ in range(4):
        code = code << U(16) | data.take(read, mode="clip")
        read += 1
    own, first = model.ranges()
    starts, sizes, bits = model.starts.astype(U), model.sizes.astype(U), U(model.bits)
    symbols = np.repeat(np.arange(len(sizes), dtype=np.int32), model.sizes)
    ranks = np.empty((steps, lanes), dtype=np.int32)
    before = last = np.zeros(lanes, dtype=np.int32)
    for step in range(steps):
        two, one, state = model.guess(before, last)
        width >>= U(ODDS)
        value = (code - low) // width
        event = state * 3
        neither = value >= first[event + 2]
        longer = value < first[event + 1]
        event += 2 - longer - (~neither)
        low += first[event] * width
        width *= own[event]
        rank = np.where(longer, two, one)
        lane = np.flatnonzero(neither)
        unit, at = width[lane] >> bits, low[lane]
        found = symbols.take(((code[lane] - at) // unit).astype(np.int64), mode="clip")
        low[lane] = at + starts[found] * unit
        width[lane] = sizes[found] * unit
        rank[lane] = found
        lane = every
        while len(lane := renormal(low, width, lane)):
            code[lane] = code[lane] << U(16) | data.take(read[lane], mode="clip")
            read[lane] += 1
            low[lane] <<= U(16)
            width[lane] <<= U(16)
        ranks[step] = rank
        before, last = last, rank
    return ranks


def pack(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The model of the ids, and a block of each `BLOCK` ids: its checksum and its code."""
    if not len(ids):
        return b"", []
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    if len(by_rank) > MOST_IDS:
        raise ValueError(f"{len(by_rank)} different ids are more than {MOST_IDS}")
    rank = np.zeros(len(counts), dtype=np.int32)
    rank[by_rank] = np.arange(len(by_rank))
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.int32)
    padded[:len(ids)] = rank[ids]
    model, codes = encode(np.ascontiguousarray(padded.reshape(blocks, BLOCK).T[:min(BLOCK, len(ids))]), by_rank)
    sums = [zlib.crc32(ids[at:at + BLOCK].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK)]
    return model.to_bytes(), [s.to_bytes(4, "little") + code for s, code in zip(sums, codes, strict=True)]


def unpack(model: bytes, blocks: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that `pack` took; a block that doesn't match its checksum raises ValueError."""
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    known = Model.from_bytes(model)
    ids = known.by_rank.astype("<u4")[decode(known, [block[4:] for block in blocks], min(BLOCK, n)).T.reshape(-1)[:n]]
    for number, block in enumerate(blocks):
        if zlib.crc32(ids[number * BLOCK:(number + 1) * BLOCK].tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"token block {number} is damaged")
    return ids
