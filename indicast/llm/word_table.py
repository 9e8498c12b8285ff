"""Distinct-word tables: encode each distinct word once, join ids by position.

Tokenizers treat the pieces between word boundaries independently.  A batch of
texts is therefore reduced to its distinct words; each is encoded once, kept
for later batches while the table is small, and the ids are put back at the
positions of the words.

Common words (Latin letters, digits, punctuation) are merged by tiktoken, which
is several times faster and gives the same ids, because both vocabularies
number their tokens in merge order.  All others go through the tokenizers
library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

TABLE_WORDS = 400_000
SLICE_WORDS = 1 << 20
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"

Encoder = Callable[[str], list[int]]


def byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words:
    """Encodes single words exactly as the tokenizers library does."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()
        special = {t["content"] for t in parsed["added_tokens"]}
        ends = parsed["model"].get("end_of_word_suffix") == WORD_END
        byte_of = byte_of_char()
        ranks = {}
        for token, i in parsed["model"]["vocab"].items():
            if token not in special:
                # 0xFF never occurs in UTF-8, so it can stand for the word's end
                closed = ends and token.endswith(WORD_END)
                chars = token.removesuffix(WORD_END) if closed else token
                ranks[bytes(byte_of[c] for c in chars) + b"\xff" * closed] = i
        merges = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.one = self._closed_words(merges) if ends else merges.encode_ordinary
        self.common = re.compile("[\n -~\u00a1-\u00ff]*").fullmatch

    @staticmethod
    def _closed_words(merges) -> Encoder:
        import regex

        split, merge = regex.compile(WORD_PIECES).findall, merges._encode_single_piece

        def one(word: str) -> list[int]:
            word = word.lower()
            if word.isalpha():
                return merge(word.encode() + b"\xff")
            return [i for piece in split(word) for i in merge(piece.encode() + b"\xff")]

        return one

    def __call__(self, words: list[str]) -> list[list[int]]:
        one, common = self.one, self.common
        out = [one(w) if common(w) and "<|" not in w else None for w in words]
        if rare := [i for i, ids in enumerate(out) if ids is None]:
            found = self.full.encode_batch_fast([words[i] for i in rare], add_special_tokens=False)
            for i, e in zip(rare, found, strict=True):
                out[i] = e.ids
        return out


def slices(batch: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about SLICE_WORDS words each."""
    ends = batch.column(words).offsets.to_numpy()[1:]
    start, base = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_WORDS, side="right")))
        yield batch.slice(start, stop - start)
        start, base = stop, ends[stop - 1]


class WordTable:
    """Ids of each distinct word, as one flat array with a range per word."""

    def __init__(self, encoder: Callable[[list[str]], list[list[int]]]):
        self.encoder = encoder
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _add(self, words: list[str]) -> None:
        encoded = self.encoder(words)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has.

        ``words`` are the words of all texts in order, ``counts`` how many
        each text has.
        """
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.place) > TABLE_WORDS:
            self.clear()
        if new := [w for w in distinct if w not in self.place]:
            self._add(new)
        rows = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        at = rows[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        # position of each id in the table: its word's start plus its rank there
        shift = np.repeat(starts - (ends - lengths), lengths)
        ids = self.ids[shift + np.arange(total)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)
