"""Token alignment against a plain comparison of byte ranges."""

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripline.llm import alignment
from tripline.llm.alignment import align_tokens, merge_cuts, overlaps


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(name: str) -> bytes:
    with open(vocabulary(name), "rb") as file:
        return file.read()


def plain_links(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of tokens, given by their ends, whose byte ranges overlap."""
    spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a, b)]
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)), st.integers(1, 9))
def test_overlaps_do_not_depend_on_the_pieces(a, b, piece):
    a, b = (np.array(sorted(ends | {41}), np.int64) for ends in (a, b))
    i, j, common = overlaps(a, b, piece)
    assert list(zip(i.tolist(), j.tolist())) == plain_links(a.tolist(), b.tolist())
    assert np.intersect1d(a, b).tolist() == a[i[common]].tolist() == b[j[common]].tolist()
    cuts = np.sum(merge_cuts(a, b, piece), 0)
    assert (np.diff(cuts)[:-1] == piece).all() and cuts[-1] == len(a) + len(b)


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    """The same figures by comparing all tokens of a text with each other, with another encoder for A."""
    coder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    known = {int(r): base64.b64decode(t) for t, r in map(bytes.split, read("byte_bpe_50k.tiktoken").splitlines())}
    held, counts = {}, Counter()
    for doc, text in texts.items():
        a = coder.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if text and b"".join(b_bytes) != (" " + text).encode():
            a, b, b_bytes = [], [], []
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in ([known[i] for i in a], b_bytes)]
        links = [(a[i], b[j]) for i, j in plain_links(*ends)]
        counts.update(links)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i1, j1 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:i1])) + "|" + ",".join(map(str, b[j:j1])))
            i, j = i1, j1
        held[doc] = (len(a), len(b), links, ";".join(groups))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {
        doc: (
            n_a, n_b, groups.count("|"), len(links), sum(counts[l] == highest[l[1]] for l in links), sum(counts[l] for l in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups,
        )
        for doc, (n_a, n_b, links, groups) in held.items()
    }


def test_alignment_equals_a_plain_comparison(spark):
    texts = {
        1: "The tokens of one text, and the tokens of another.", 2: "The tokens of one text, and the tokens of another.", 3: None, 4: "",
        5: "<|endoftext|> </s> <unk> stand for themselves", 6: "Größe   naïve\n\n\tüber 1234567 ▁ x", 7: " ", 8: "日本語 and 🚲🚲 emoji\x00",
        9: "overlap " * 400, 10: "x" * 3000,
    }
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts.items()], "doc_id long, text string, groups string").repartition(3)
    found = align_tokens(docs, read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model"), keep_groups=True)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == plain_alignment(texts)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_nothing_to_align(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = align_tokens(docs, read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model"))
    assert [tuple(r) for r in found.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_stored_rows_stay_as_small_as_a_text(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(alignment, "stored", lambda df, job, store=alignment.stored: kept.append(store(df, job)) or kept[-1])
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text number ', id, ' of many') AS text").coalesce(1)
    found = align_tokens(docs, read("byte_bpe_50k.tiktoken"), read("piece_bpe_32k.model")).collect()
    sizes = [len(r["links"]) + len(r["pair"]) for r in kept[0].select("links", "pair").collect()]
    assert len(found) == len(sizes) == 300
    assert max(sizes) < 30
