"""The jobs over whole tables, every stated column against a plain reading of the same documents."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tripline.llm import queries


def sha(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_token_digests(spark, odd, documents):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc_id, text in documents.items():
        ids = library.encode_ordinary(text or "")
        expected[doc_id] = (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))
    assert {r[0]: tuple(r[1:4]) for r in queries.byte_token_digests(spark, odd).collect()} == expected


def test_packed_ids(spark, odd, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY))
    expected = set()
    for doc_id, text in documents.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            expected.add((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = queries.packed_pieces(spark, odd).collect()
    assert len(rows) == len(expected) and {tuple(r[:5]) for r in rows} == expected
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_left_text_digests(spark, odd, documents):
    expected, seen = {}, set()
    for doc_id, text in sorted(documents.items()):
        held = (text or "").encode()
        gone = np.zeros(len(held) + 2, bool)  # one place before and one after the text
        for s in range(len(held) - 99):
            window = hashlib.blake2b(held[s : s + 100], digest_size=16).digest()
            if window in seen:
                gone[s + 1 : s + 101] = True
            seen.add(window)
        spans = int((gone[1:] & ~gone[:-1]).sum())
        expected[doc_id] = (len(held), int(gone.sum()), spans, sha(np.frombuffer(held, np.uint8)[~gone[1:-1]].tobytes()))
    assert {r[0]: tuple(r[1:5]) for r in queries.repeated_passages(spark, odd).collect()} == expected


def test_page_records(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first, expected = {}, {}
    for page_id, payload in sorted(pages.items()):
        kept = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (len(payload), digest, "response", None) if kept == page_id else (len(payload), digest, "revisit", kept)
    assert {r[0]: tuple(r[1:5]) for r in queries.page_captures(spark, odd).collect()} == expected


def test_learned_scores_state_their_fold(spark, odd, documents):
    toxic = queries.toxicity_scores(spark, odd).collect()
    assert {r["doc_id"]: r["held_out"] for r in toxic} == {d: fold(d, 4) == 2 for d in documents}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in toxic)
    found = queries.predicted_languages(spark, odd).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {d: fold(d, 3) == 1 for d in documents}
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in documents[r["doc_id"]] or "")) for r in found)
