"""Encoding by parts, packing, token files and the tree encoder, against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm import bpe_tree, packing, token_files
from citeweave.llm.tokens import PartEncoder, tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def whole_ids(docs, tokenizer):
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.select("doc_id", "text").collect()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_parts_encode_as_whole_texts(texts, tokenizer):
    encoder = PartEncoder(tokenizer_file("byte_bpe_50k.json"))
    for column in (texts, [t for t in texts if t and "\n" not in t and "  " not in t and "\x00" not in t and " \u2003" not in t]):
        ids, at = encoder.encode(pa.array(column))
        for k, text in enumerate(column):
            assert ids[at[k]:at[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [16, 64, 1024])
def test_packing_places_every_piece_once(docs, whole_ids, size):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), size=size, end_id=2).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == whole_ids.keys()
    for doc_id, ids in whole_ids.items():
        ids, own = [*ids, 2], sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and len(own) == -(-len(ids) // size)
        assert all(r.length == size for r in own[1:])
        assert all(r.ids_crc32 == crc(ids[r.start:r.start + r.length]) for r in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // size) * 1.03 + 1


def test_plan_places_large_histograms_almost_without_waste():
    rng = np.random.default_rng(1)
    lengths, n = np.unique(np.clip(rng.lognormal(5.5, 1.0, 200_000), 1, 1024).astype(int), return_counts=True)
    counts = dict(zip(lengths.tolist(), n.tolist(), strict=True))
    placed, sequences = defaultdict(int), 0
    for pattern, repeats in packing.plan_sequences(counts, 1024):
        assert sum(pattern) <= 1024
        sequences += repeats
        for length in pattern:
            placed[length] += repeats
    assert placed == counts
    assert sequences <= 1.002 * sum(k * v for k, v in counts.items()) / 1024 + 1


def test_packing_of_an_empty_table(no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_token_files_round_trip(spark, docs, whole_ids, tmp_path):
    manifest = token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer_file("byte_bpe_50k.json"))
    found, start, expected = token_files.read_token_files(manifest), 0, []
    for doc_id, ids in sorted(whole_ids.items()):
        expected.append((doc_id, start, len(ids) + 1, crc([*ids, 0])))
        start += len(ids) + 1
    assert sorted(map(tuple, found.collect())) == expected
    for file in manifest.collect():
        for row in reversed(range(file.n_records)):
            (doc_id, ids), = token_files.records_at(file.records, file.positions, file.width, [row])
            assert ids.tolist() == [*whole_ids[doc_id], 0]


def test_damaged_records_are_found(tmp_path):
    record = bytearray(token_files.framed(b"12345678" + b"\x01\x00" * 9))
    record[20] ^= 1
    (tmp_path / "damaged.records").write_bytes(record)
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.records_of(str(tmp_path / "damaged.records"), 2))
    (tmp_path / "cut.records").write_bytes(token_files.framed(b"12345678")[:-1])
    with pytest.raises(ValueError, match="ends within"):
        list(token_files.records_of(str(tmp_path / "cut.records"), 2))


def test_token_files_of_an_empty_table(no_docs, tmp_path):
    manifest = token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(manifest).count() == 0


@pytest.mark.parametrize("leaf", [1, 3, 17, 500])
def test_tree_encodes_as_whole_texts(texts, leaf):
    tree = bpe_tree.TreeEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"), leaf=leaf)
    for text in texts:
        text = (text or "")[: 3000 if leaf < 100 else None]
        ids = tree.encode(text)
        assert ids == tree.plain.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_digests_of_encoded_texts(docs, no_docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = bpe_tree.TreeEncoder(ranks).plain
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for r in bpe_tree.encoded_texts(docs, ranks).collect():
        ids = plain.encode_ordinary(texts[r.doc_id])
        assert (r.ids, r.n_tokens) == (ids, len(ids))
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert bpe_tree.encoded_texts(no_docs, ranks).count() == 0
