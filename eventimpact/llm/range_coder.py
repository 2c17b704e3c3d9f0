"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id: order 0 tracks token frequencies, and orders 1 and 2 each predict the
most likely next id from the previous one or two. The predictions are mixed into one distribution,
with weights learned from each model's past accuracy at the current confidence levels.

A block is split into lanes that advance in lockstep, one id per step, so that numpy can vectorize
the work. Each lane has its own range coder and all share the model. The model is reset for every
block and uses only integer arithmetic, so blocks can be decoded independently on any platform.

Block format (little-endian): magic, number of ids, alphabet size, CRC-32 of the ids as uint32;
code word count per lane (uint16); code words (uint32); CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from eventimpact.errors import EventImpactError

MAGIC = b"TOK1"
HEADER_FORMAT = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
LANE_LENGTH = 256

ID_BITS = 20
CONFIDENCE_BITS = 3
CONTEXT_BITS = 17
WEIGHT_BITS = 7
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1
# The odd number nearest to 2 ** 32 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B9)
# The next confidence after a miss and after a hit for each level, pre-shifted to its bit field.
CONFIDENCE_LEVELS = np.arange(1 << CONFIDENCE_BITS, dtype=np.int32)
CONFIDENCE_TRANSITIONS = (
    CONFIDENCE_LEVELS.take(CONFIDENCE_LEVELS[:, None] + [-1, 1], mode="clip").ravel()
    << ID_BITS
)


class CorruptBlockError(EventImpactError):
    """Raised when a block of token ids fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids, which must be less than ``2 ** ID_BITS``."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > 1 << ID_BITS:
        raise ValueError(f"token ids must be below {1 << ID_BITS}")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = MixingModel(alphabet_size, n_lanes)
    encoder = RangeEncoder(n_lanes, n_steps)
    for step_ids in np.ascontiguousarray(padded.T, np.int32):
        model.predict()
        encoder.put(*model.interval(step_ids), model.total_bits)
        model.learn(step_ids)
    lengths, words = encoder.finish()
    header = struct.pack(
        HEADER_FORMAT, MAGIC, len(ids), alphabet_size, zlib.crc32(ids.astype("<u4"))
    )
    body = header + lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 token ids, verifying both checksums."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(MAGIC) or _checksum(body) != checksum:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_ids, alphabet_size, expected_crc = struct.unpack_from(HEADER_FORMAT, body)
    n_lanes, n_steps = _lane_shape(n_ids)
    lengths = np.frombuffer(body, "<u2", n_lanes, HEADER_BYTES)
    words = np.frombuffer(body, "<u4", offset=HEADER_BYTES + lengths.nbytes)
    model = MixingModel(alphabet_size, n_lanes)
    decoder = RangeDecoder(lengths, words)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        model.predict()
        step_ids[:] = model.id_at(decoder.peek(model.total_bits))
        decoder.take(*model.interval(step_ids), model.total_bits)
        model.learn(step_ids)
    ids = np.ascontiguousarray(decoded.T, "<u4").ravel()[:n_ids]
    if zlib.crc32(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _lane_shape(n_ids: int) -> tuple[int, int]:
    return -(-n_ids // LANE_LENGTH), min(n_ids, LANE_LENGTH)


class NextTokenPredictor:
    """Predicts the next id per context by running majority vote, with the margin as confidence."""

    def __init__(self, n_contexts: int):
        self.table = np.zeros(n_contexts, np.int64)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self.table.take(contexts).astype(np.int32)
        self.contexts = contexts
        self.guess = entries & ((1 << ID_BITS) - 1)
        self.confidence = (entries >> ID_BITS) & ((1 << CONFIDENCE_BITS) - 1)

    def learn(self, ids: np.ndarray, sequence_numbers: np.ndarray) -> np.ndarray:
        """Update the table and return 1 for each correct prediction.

        When lanes share a context, the update with the highest sequence number is kept.
        """
        hits = (ids == self.guess).view(np.int8)
        candidates = self.guess + (ids - self.guess) * (self.confidence == 0)
        entries = CONFIDENCE_TRANSITIONS.take(2 * self.confidence + hits) | candidates
        np.maximum.at(self.table, self.contexts, sequence_numbers | entries)
        return hits


class MixingModel:
    """Mixes orders 0, 1 and 2 into integer frequencies that sum to ``2 ** total_bits``."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self.order0_bits = (alphabet_size - 1).bit_length() + 3
        self.total_bits = self.order0_bits + WEIGHT_BITS
        self.counts = np.zeros(alphabet_size, np.int64)
        self.uncounted = []
        self._scale_order0(np.ones(alphabet_size, np.int64))
        self.order1 = NextTokenPredictor(alphabet_size)
        self.order2 = NextTokenPredictor(1 << CONTEXT_BITS)
        # Per confidence state: how often order 0, 1 or 2 was the highest to predict the id.
        self.wins = np.tile([8, 1, 1], (2 << 2 * CONFIDENCE_BITS, 1))
        self.last = self.before_last = np.zeros(n_lanes, np.uint32)
        self.stamps = np.arange(n_lanes) << (ID_BITS + CONFIDENCE_BITS)
        self.n_steps = 0

    def predict(self) -> None:
        order1, order2 = self.order1, self.order2
        bigram_hashes = (
            self.before_last * GOLDEN_RATIO_MULTIPLIER + self.last
        ) * GOLDEN_RATIO_MULTIPLIER >> (32 - CONTEXT_BITS)
        order1.predict(self.last.astype(np.intp))
        order2.predict(bigram_hashes.astype(np.intp))
        confidences = order2.confidence << CONFIDENCE_BITS | order1.confidence
        self.state = (confidences << 1 | (order1.guess == order2.guess)).astype(np.intp)
        weights = ((self.wins.T << WEIGHT_BITS) // self.wins.sum(axis=1)).astype(
            np.int32
        )
        weight1 = weights[1].take(self.state)
        weight2 = weights[2].take(self.state)
        self.weight0 = (1 << WEIGHT_BITS) - weight1 - weight2
        self.mass1, self.mass2 = (
            weight1 << self.order0_bits,
            weight2 << self.order0_bits,
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive cumulative frequency and the frequency of each id."""
        predicted_mass = self.mass1 * (self.order1.guess == ids) + self.mass2 * (
            self.order2.guess == ids
        )
        return self._below(ids), predicted_mass + self.weight0 * self.frequency.take(
            ids
        )

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracting the mass of both predictions reduces this to an order-0 table lookup.
        """
        prediction1 = self.order1.guess
        prediction2 = self.order2.guess
        offset1 = targets - self._below(prediction1)
        offset2 = (
            targets
            - self._below(prediction2)
            - self.mass1 * (prediction1 == prediction2)
        )
        for offset, mass in ((offset1, self.mass1), (offset2, self.mass2)):
            targets = targets - np.minimum(np.maximum(offset, 0), mass)
        return self.id_of_slot.take(targets // self.weight0)

    def learn(self, ids: np.ndarray) -> None:
        self.stamps += len(ids) << (ID_BITS + CONFIDENCE_BITS)
        hits1 = self.order1.learn(ids, self.stamps)
        hits2 = self.order2.learn(ids, self.stamps)
        outcomes = 3 * self.state + np.maximum(hits1, 2 * hits2)
        self.wins += np.bincount(outcomes, minlength=self.wins.size).reshape(-1, 3)
        self.before_last, self.last = self.last, ids.view(np.uint32)
        self.uncounted.append(ids)
        self.n_steps += 1
        if self.n_steps.bit_count() == 1 and self.n_steps < LANE_LENGTH:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=len(self.counts)
            )
            self._scale_order0(self.counts)
            self.uncounted = []

    def _below(self, ids: np.ndarray) -> np.ndarray:
        predicted_mass = self.mass1 * (self.order1.guess < ids) + self.mass2 * (
            self.order2.guess < ids
        )
        return predicted_mass + self.weight0 * self.cumulative.take(ids)

    def _scale_order0(self, counts: np.ndarray) -> None:
        """Normalize counts to frequencies >= 1 with a fixed sum. Runs whenever counts double."""
        total = 1 << self.order0_bits
        self.frequency = (1 + counts * (total - len(counts)) // counts.sum()).astype(
            np.int32
        )
        self.frequency[counts.argmax()] += total - self.frequency.sum()
        self.cumulative = np.cumsum(self.frequency, dtype=np.int32) - self.frequency
        ids = np.arange(len(counts), dtype=np.min_scalar_type(len(counts)))
        self.id_of_slot = np.repeat(ids, self.frequency)


class RangeEncoder:
    """A 64-bit range encoder per lane. Carry propagation is deferred until ``finish``."""

    def __init__(self, n_lanes: int, n_steps: int):
        self.low = np.zeros(n_lanes, np.uint64)
        self.range = ~self.low
        # Row 0 is an empty sentinel, so each lane's first word has a predecessor for a zero carry.
        self.words = np.zeros((n_steps + 2, n_lanes), np.uint64)
        self.newest = np.arange(n_lanes)

    def put(
        self, cumulative: np.ndarray, frequency: np.ndarray, total_bits: int
    ) -> None:
        scale = self.range >> total_bits
        self._raise_low(scale * cumulative.astype(np.uint64))
        self.range = scale * frequency.astype(np.uint64)
        self._emit(np.flatnonzero(self.range <= WORD_MASK))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return the lane lengths and words in lane order. Trailing zeros are implied."""
        n_lanes = len(self.low)
        self._raise_low(np.uint64(WORD_MASK))
        self._emit(np.arange(n_lanes))
        lengths = self.newest // max(n_lanes, 1)
        words = self.words[1 : lengths.max(initial=0) + 1]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> WORD_BITS
        return lengths, words.T[np.arange(len(words)) < lengths[:, None]] & WORD_MASK

    def _raise_low(self, increment: np.ndarray) -> None:
        self.low += increment
        self.words.ravel()[self.newest[self.low < increment]] += 1

    def _emit(self, lanes: np.ndarray) -> None:
        self.newest[lanes] += len(self.low)
        self.words.ravel()[self.newest[lanes]] = self.low[lanes] >> WORD_BITS
        self.low[lanes] <<= WORD_BITS
        self.range[lanes] <<= WORD_BITS


class RangeDecoder:
    """Decodes ``RangeEncoder`` output. ``code`` is the stream value minus the lower bound."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        ends = np.cumsum(lengths, dtype=np.int64)
        self.words = np.insert(words.astype(np.uint64), ends, 0)
        self.newest = ends - lengths + np.arange(len(lengths)) + 1
        self.code = self.words[self.newest - 1] << WORD_BITS | self.words[self.newest]
        self.range = ~np.zeros(len(lengths), np.uint64)

    def peek(self, total_bits: int) -> np.ndarray:
        return (self.code // (self.range >> total_bits)).astype(np.int32)

    def take(
        self, cumulative: np.ndarray, frequency: np.ndarray, total_bits: int
    ) -> None:
        scale = self.range >> total_bits
        self.code -= scale * cumulative.astype(np.uint64)
        self.range = scale * frequency.astype(np.uint64)
        lanes = np.flatnonzero(self.range <= WORD_MASK)
        self.newest[lanes] += 1
        self.code[lanes] = (
            self.code[lanes] << WORD_BITS | self.words[self.newest[lanes]]
        )
        self.range[lanes] <<= WORD_BITS
