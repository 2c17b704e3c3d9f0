"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventimpact.llm.arrays import (
    TextBuffer,
    to_binary_array,
    build_byte_mask,
    lengths_to_offsets,
    concat_ranges,
)

MAX_REMEMBERED_BYTES = 48 << 20
PIECES_PER_CALL = 512

LETTER_BYTES = build_byte_mask(string.ascii_letters.encode())
PUNCTUATION_BYTES = build_byte_mask(string.punctuation.encode())
# Leading bytes of UTF-8 characters that cannot be whitespace.
KNOWN_VISIBLE_BYTES = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class PieceTokenizer:
    """Caching tokenizer that matches ``tokenizers`` without special tokens, but is much faster.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
    Texts are split there, and each piece's token ids are stored in a size-limited cache. With other
    tokenizer types, or if a text contains an added token, the text goes to the library unsplit.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._library = None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._library is None:
            self._load()
        texts = TextBuffer(column)
        bounds = np.flatnonzero(self._cuts(texts, column))
        pieces = to_binary_array(texts.data, bounds).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = lengths_to_offsets(self._counts)[cache_indices][piece_indices]
        counts = self._counts[cache_indices][piece_indices]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(bounds, texts.offsets)
        ]
        return self._ids[concat_ranges(starts, counts)], np.diff(token_offsets)

    def _load(self) -> None:
        self._library = Tokenizer.from_str(self.definition)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _cuts(self, texts: TextBuffer, column: pa.Array) -> np.ndarray:
        """Return a mask marking the first byte of each piece and the end of the buffer."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._can_cut:
            current_byte = texts.data[:-1]
            next_byte = texts.data[1:]
            before_word = KNOWN_VISIBLE_BYTES[next_byte]
            last_line_feed = before_word & (current_byte == ord("\n"))
            is_boundary[1:-1] = last_line_feed | (
                LETTER_BYTES[current_byte] & PUNCTUATION_BYTES[next_byte]
            )
            is_boundary[:-2] |= last_line_feed | (
                before_word & (current_byte == ord(" "))
            )
            for token in self._added_tokens:
                for row in np.flatnonzero(pc.match_substring(column, token)):
                    is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        is_boundary[texts.offsets] = True
        return is_boundary

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, tokenizing and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        # Look up cached entries in the input so that the hash table is built on the smaller side.
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        ids, counts = [self._ids], [self._counts]
        for start in range(0, len(misses), PIECES_PER_CALL):
            batch = misses[start : start + PIECES_PER_CALL]
            texts = [piece.decode(errors="replace") for piece in np.asarray(batch)]
            encoding = self._library.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(
            counts, dtype=np.int32
        )
        return cache_indices
