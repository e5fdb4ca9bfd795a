"""Whole-text tokenisation in Spark tasks with a vocabulary of the ``tokenizers`` library.

A byte-level tokenizer never merges across the start of a white-space run that
follows a word.  Texts are therefore cut there, each distinct piece is encoded
once per worker, and the ids of all its repeats are looked up by hash.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from logloom.llm.textbatch import WHITE_SPACE, TextSlice, ranges, span_hashes

MOST_CACHED_PIECES = 1_000_000
_JOINED_BYTES = 1 << 16

_encoders: dict[str, PieceEncoder] = {}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder_for(vocabulary: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary given as JSON text; it outlives a single task."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = PieceEncoder(vocabulary)
    return _encoders[vocabulary]


class PieceEncoder:
    """Encodes slices of texts; a special token's name in a text becomes that token, as by the library's default."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        size = self._tokenizer.get_vocab_size()
        self.widths = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._from, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows back to back, and the index of each row's first id."""
        starts, ends = _pieces(part)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(part) + 1, np.int64)
        distinct, inverse = np.unique(span_hashes(part.data, starts, ends), return_inverse=True)
        known = self._find(distinct)
        if (known < 0).any():
            if len(self._keys) + len(distinct) > MOST_CACHED_PIECES:
                self._forget()
                known = np.full(len(distinct), -1)
            example = np.zeros(len(distinct), np.int64)
            example[inverse] = np.arange(len(inverse))
            new = np.flatnonzero(known < 0)
            self._learn(distinct[new], part.data, starts[example[new]], ends[example[new]])
            known = self._find(distinct)
        at = known[inverse]
        counts = self._count[at]
        ids = self._ids[ranges(self._from[at], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, before[np.searchsorted(starts, part.bounds)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode unseen pieces; those shaped ``white space, word`` are joined, as no merge crosses them."""
        joins = WHITE_SPACE[data[starts]] & ~WHITE_SPACE[data[ends - 1]] & ~_wide_space_before(data, ends)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        keys, starts, ends = keys[order], starts[order], ends[order]
        n, lengths = int(joins.sum()), ends - starts
        texts, sums = [], np.cumsum(lengths[:n])
        joined = data[ranges(starts[:n], lengths[:n])].tobytes()
        at = 0
        while at < len(joined):
            end = int(sums[min(np.searchsorted(sums, at + _JOINED_BYTES), n - 1)])
            texts.append(joined[at:end].decode("utf-8", "replace"))
            at = end
        texts += [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[n:], ends[n:], strict=True)]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter((i for x in found for i in x), np.uint32, sum(map(len, found)))
        token_ends, piece_ends = np.cumsum(self.widths[ids]), np.cumsum(lengths)
        last = np.searchsorted(token_ends, piece_ends, "right")
        counts = np.diff(last, prepend=0)
        added = np.arange(len(self._count), len(self._count) + len(counts))
        self._from = np.concatenate([self._from, len(self._ids) + last - counts])
        self._count = np.concatenate([self._count, counts])
        self._ids = np.concatenate([self._ids, ids])
        order = np.argsort(keys)
        at = np.searchsorted(self._keys, keys[order])
        self._keys, self._order = np.insert(self._keys, at, keys[order]), np.insert(self._order, at, added[order])


def _pieces(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans that cover all texts, each a white-space run with the word after it."""
    data = part.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    white = WHITE_SPACE[data]
    begins = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    begins = begins[~_wide_space_before(data, begins)]
    mark = np.zeros(len(data) + 1, bool)
    mark[begins] = True
    mark[part.bounds] = True
    edges = np.flatnonzero(mark)
    return edges[:-1], edges[1:]


def _wide_space_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII, which joins the run."""
    c, b, a = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    rest = ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80)) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80))
    return two | general | rest
