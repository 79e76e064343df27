"""Tokenizer files, and fast encoding of whole texts by the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# A byte-level BPE tokenizer first cuts a text into pieces, and merges within them only.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = regex.compile(SPLIT_PATTERN)
# White space never follows other characters within a piece. So a text may be cut before any
# white space that follows a visible character, and its parts encode as they do in place.
PART_START = regex.compile(r"(?<=[^\s\x00\x1c-\x1f])(?=[ \n])")
_UNSAFE = r"\x00|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \n]"
_CACHED = 300_000  # parts and pieces whose ids an encoder keeps, about 200 bytes each


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def text_parts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into parts that encode independently, and where each text's parts begin."""
    if pc.any(pc.match_substring_regex(column, _UNSAFE)).as_py():
        parts = [PART_START.split(t) for t in column.to_pylist()]
        return pa.array(chain.from_iterable(parts), pa.string()), np.cumsum([0, *map(len, parts)])
    marked = pc.replace_substring(pc.replace_substring(column, " ", "\0 "), "\n", "\0\n")
    lists = pc.split_pattern(marked, "\0")
    return lists.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))


class PartEncoder:
    """Encodes texts by a byte-level BPE tokenizer file, each distinct part of a block once.

    The strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _part_ids(self, part: str) -> bytes:
        found, pieces = [], _PIECES.findall(part)
        for piece in pieces:
            ids = self.known.get(piece)
            if ids is None:
                tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
                ids = self.known[piece] = array("I", [t.id for t in tokens]).tobytes()
            found.append(ids)
        return b"".join(found) if len(found) != 1 else found[0]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (one more entry than texts)."""
        parts, text_at = text_parts(pc.fill_null(column, ""))
        coded = parts.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        known, found = self.known, []
        if len(known) > _CACHED:
            known.clear()
        for part in coded.dictionary.to_pylist():
            ids = known.get(part)
            if ids is None:
                ids = known[part] = self._part_ids(part)
            found.append(ids)
        pool = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        ids = pool[np.repeat(begins[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate(([0], ends))[text_at]


_loaded = lru_cache(maxsize=2)(PartEncoder)


@contextmanager
def part_encoder(path: str) -> Iterator[PartEncoder]:
    """The encoder of this worker process for a file; what it keeps is dropped when the task ends."""
    encoder = _loaded(path)
    try:
        yield encoder
    finally:
        encoder.known.clear()
