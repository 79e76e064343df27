"""Byte-level BPE encoding and decoding as a tree of joins.

The halves of a text are encoded on their own, down to leaves. Two neighbours are
joined by encoding a window around their border again. The window grows to both
sides until it begins and ends where white space follows a visible character: no
piece of the split pattern reaches across such a place and no merge reaches across
pieces, so all tokens outside the window are final. The join is associative, so the
shape of the tree does not matter. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import text_blocks, texts_of
from citeweave.llm.components import map_texts
from citeweave.llm.tokens import SPLIT_PATTERN

LEAF_CHARS = 16_384
_BREAK = regex.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])")
_BREAK_BACKWARDS = regex.compile(r"(?r)(?<=[^\s\x1c-\x1f])(?=[ \n])")


class TreeEncoder:
    """Encodes and decodes by a file of ranks, without special tokens."""

    def __init__(self, ranks: str, leaf: int = LEAF_CHARS):
        import tiktoken

        with open(ranks, "rb") as lines:
            order = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=order, special_tokens={})
        self.bytes_of = {rank: token for token, rank in order.items()}
        self.leaf = max(1, leaf)

    def encode(self, text: str, low: int = 0, high: int | None = None) -> list[int]:
        """The ids of text[low:high]."""
        high = len(text) if high is None else high
        if high - low <= self.leaf:
            return self.plain.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        return self.join(text, low, middle, high, self.encode(text, low, middle), self.encode(text, middle, high))

    def join(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of text[low:high] from those of its two sides."""
        before = _BREAK_BACKWARDS.search(text, low + 1, middle)
        after = _BREAK.search(text, middle, high)
        begin, end = before.start() if before else low, after.start() if after else high
        kept = len(left) - self._tokens_over(reversed(left), len(text[begin:middle].encode()))
        dropped = self._tokens_over(right, len(text[middle:end].encode()))
        return [*left[:kept], *self.plain.encode_ordinary(text[begin:end]), *right[dropped:]]

    def _tokens_over(self, ids, size: int) -> int:
        """How many of the ids, in the given order, cover `size` bytes."""
        n = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.bytes_of[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def tree_encoder(ranks: str) -> TreeEncoder:
    """One encoder per worker process and file."""
    return TreeEncoder(ranks)


def encoded_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Each document's token ids, with digests of the ids and of the bytes they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 and, with `with_ids`, ids. Null texts count as empty and have no
    ids; repeated rows give repeated results; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_encoder(ranks)
        for block in text_blocks(batches, "text"):
            ids = [encoder.encode(t) for t in texts_of(block, "text")]
            columns = [
                block.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids], pa.string()),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_texts(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")), encode, schema)
