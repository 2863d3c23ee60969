"""Corpus operators against plain-Python versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tripline.llm import byte_bpe, embeddings, language, packing, quality, repeats, sharding, simhash, toxicity, warc
from tripline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary
from tripline.llm.suffixes import sort_suffixes
from tripline.llm.trees import fit_trees
from tripline.session import new_run_folder

SYLLABLES = "ba de li mo nu ra se ti vo ku pa re".split()
PASSAGE = "this passage of well over one hundred bytes was copied from one text into several others, word for word, without a change."


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: plain ones, copies, near copies, a shared passage, null, empty, blank, one word, signs and a very long one."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(60, 300)) for _ in range(40)]
    near = [plain[0] + " " + sentence(rng, 1) for _ in range(5)]
    shared = [f"{sentence(rng, 60)} {PASSAGE} {sentence(rng, 60)}" for _ in range(6)]
    odd = [None, "", " \n\t ", "one", "It's 'll ﬁne: ÉTÉ 日本 ΟΔΟΣ 🙂\n\n\n  x y", "a" * 3000, "ab\n" * 500]
    return [*plain, *near, *shared, plain[1], plain[1], *odd, sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under ids from 0, a repeated row, a row without an id, and extra columns whose names clash with results."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 3), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, length bigint").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_near_copies_match_all_pairs(docs, texts, no_docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    for i in prints:
        assert (got[i]["fingerprint"], got[i]["component_id"]) == (f"{prints[i]:016x}", group[i])
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == set(group.values()) | {None}


def test_texts_under_one_id_are_judged_apart(spark):
    rng = random.Random(21)  # made up: id 5 stands for two texts, one of them a copy of text 1
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (9, b), (5, b), (None, a), (None, c), (None, c), (7, d), (None, d)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (5, b), (5, b), (None, c), (7, d)])


def test_shared_variants_split_by_bits_find_the_same_groups(monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 30, np.uint64)
    near = base[:10] ^ np.uint64(1 << 50) ^ np.uint64(0b101)
    values = np.concatenate([base, near, near ^ np.uint64(1 << 20)])
    whole = simhash.roots(len(values), *simhash.shared_variants(values, np.full(len(values), 2), 64))
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 2000)
    split = simhash.roots(len(values), *simhash.shared_variants(values, np.full(len(values), 2), 64))
    assert (whole == split).all() and len(set(whole)) == 30


def test_statistics_match_a_plain_count(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = quality.judge_quality(docs, quality.learn_rules(docs, labels)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id here" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(r[name] for name in quality.COUNTS) == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert r["kept"] == (not r["base_failed"])  # nothing was learned


def test_trees_keep_their_trend_and_learn():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 2))
    y = ((x[:, 0] < 0.6) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = fit_trees(x, y, [-1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.probability(line)) <= 1e-12).all()
    assert ((trees.probability(x) > 0.5) == (x[:, 0] < 0.6)).mean() > 0.97


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, docs, texts, no_docs):
    rows = sharding.shard_by_size(docs, shards=3).toPandas()
    assert len(rows) == docs.count() and set(rows["shard"]) <= {0, 1, 2}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    for r in rows.dropna().itertuples():
        held = (texts[int(r.doc_id)] or "").encode()
        assert (r.size, r.text_crc32) == (len(held) + 8, zlib.crc32(held))
    assert sharding.shard_by_size(no_docs).count() == 0
    # Made up: one text holds a third of all rows and must be divided.
    many = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, repeat('same ', 40), repeat(string(id), 40)) as text")
    sizes = sharding.shard_by_size(many, shards=12).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 12 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()


def test_language_of_held_out_texts(spark, no_docs):
    rng = random.Random(1)  # two made-up languages
    own = {"xx": "ka lo mi", "yy": "sch ein ung"}
    rows = [(i, " ".join("".join(rng.choices(own[l].split(), k=3)) for _ in range(40)), l) for i in range(80) for l in own]
    model = language.learn_languages(spark.createDataFrame(rows[:100], "doc_id bigint, text string, lang string"))
    odd = [(900, None, None), (901, "12 !?", None), (902, "", None), (903, "日本語", None)]
    found = {(r["doc_id"], r["lang_pred"]): r for r in language.identify(spark.createDataFrame(rows[100:] + odd, "doc_id bigint, text string, lang string"), model).collect()}
    assert all((i, l) in found for i, _, l in rows[100:])
    assert all(found[i, "und"]["score"] == 0 for i in (900, 901, 902)) and (903, "und") not in found
    nothing = language.learn_languages(no_docs.selectExpr("doc_id", "text", "string(null) as lang"))
    assert nothing.names == []


def test_overfull_ranges_are_subdivided(spark):
    # Made-up documents: 3,000 empty ones, some without an id, weigh as little as a few long ones.
    rows = [(None if n % 3 else n, "") for n in range(3000)] + [(n, f"text {n} " * 2000) for n in range(3000, 3400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    keyed = docs.selectExpr("text", "bigint(length(text) + 8) as size", "xxhash64(text) as text_key", "xxhash64(monotonically_increasing_id()) as doc_key")
    keyed = sharding.stored(keyed, "test-keys")
    ranged, _ = sharding.balanced_ranges(keyed, 8, keyed.agg({"size": "sum"}).first()[0], range_rows=500)
    assert ranged.groupBy("key_range").count().agg({"count": "max"}).first()[0] <= 500
    shards = {}
    for row in sharding.shard_by_size(docs, 4, range_rows=500).collect():
        shards.setdefault(row["shard"], []).append(row)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    assert len({r["shard"] for own in shards.values() for r in own if r["size"] == 8}) == 1  # equal texts stay together
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)


def test_archives_read_back_whole(spark):
    pages = [
        (1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://[", ""), (5, "http://a.example/", "x\r\n\r\nWARC/1.1\r\n\r\né"),
        (5, "http://a.example/", "x\r\n\r\nWARC/1.1\r\n\r\né"), (None, "http://c.example", "same"),
    ]
    folder = new_run_folder(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(table, folder, table["page_id"].cast("string"))
    rows = warc.capture_histories(warc.read_index(spark, folder)).collect()
    assert [(r["url_key"], r["captured"]) for r in rows] == sorted((r["url_key"], r["captured"]) for r in rows)
    got = Counter((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows)
    size = len(pages[4][2].encode())
    assert got == Counter(
        {(1, "response", None, 4): 1, (2, "revisit", 1, 4): 1, (None, "revisit", 1, 4): 1, (3, "response", None, 0): 1, (4, "revisit", 3, 0): 1, (5, "response", None, size): 2}
    )


def test_capture_runs_merge_block_by_block(spark, monkeypatch):
    # Made-up entries: one URL holds a third of them, and every archive is a sorted run.
    rng = random.Random(4)
    entries = [
        (rng.choice(["hot", f"u{rng.randrange(50)}", f"v{rng.randrange(9)}"]), str(rng.randrange(40)), rng.choice([None, n]), None, 0, "", "response", None, f"run{n % 7}", n)
        for n in range(3000)
    ]
    key = lambda e: (e[0], e[1], e[2] is not None, e[2] or 0, e[8], e[9])
    columns = [name for name, _ in map(str.split, warc.INDEX_FIELDS.split(", "))]
    runs = [sorted((e for e in entries if e[8] == f"run{n}"), key=key) for n in range(7)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, e)) for e in run], warc._arrow(warc.INDEX_FIELDS)) for run in runs]
    monkeypatch.setattr(warc, "BLOCK_ROWS", 3)
    blocks = list(warc._cut_runs(iter(batches), [key(entries[5])]))
    found = []
    for part in (0, 1):
        own = sorted((b for b in blocks if b[0] == part), key=lambda b: (b[1], b[2], b[3], b[4] is not None, b[4] or 0, b[5], b[6]))
        found += [tuple(e.values()) for e in warc.merge_blocks((b[1], b[7], b[8]) for b in own)]
    assert found == sorted(entries, key=key)
    index = spark.createDataFrame([e for run in runs for e in run], warc.INDEX_FIELDS)
    assert [tuple(r) for r in warc.capture_histories(index, 5).collect()] == found
    assert warc.capture_histories(index.limit(0), 5).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    data = [sorted(rng.choices(range(9), k=rng.randint(0, 6))) for _ in range(runs)]
    assert list(warc.merge_runs(data, lambda x: (x,))) == sorted(x for run in data for x in run)


def odd_strings(count: int = 3000) -> list[str]:
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "'", "s", "t", "re", "ve", "ll", "d", "a", "É", "1", "²", "!", "\t", "日本", "ß", "🙂", "é", " ", "Σ", "\x1c"]
    return ["", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(count)), "a" * 2000, " " * 200]


def test_byte_level_ids_equal_the_library(spark, docs, texts):
    import tiktoken

    held = vocabulary(BYTE_VOCABULARY)
    bpe = byte_bpe.ByteBpe(held)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    strings = odd_strings()
    ids, offsets = bpe.encode(strings)
    for text, a, b in zip(strings, offsets, offsets[1:]):
        assert ids[a:b].tolist() == reference.encode_ordinary(text), repr(text)
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, held), held).collect():
        assert r["decoded"].decode() == (r["text"] or "")
        assert (r["byte_ends"] or [0])[-1] == len(r["decoded"])


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    strings = odd_strings()
    ids, offsets = packing.WordBpe(vocabulary(WORD_VOCABULARY)).encode([s.encode() for s in strings])
    for text, found, a, b in zip(strings, reference.encode_batch(strings, add_special_tokens=False), offsets, offsets[1:]):
        assert ids[a:b].tolist() == found.ids, repr(text)


def test_pieces_fill_sequences(docs, no_docs):
    from tripline.operators.storage import stored

    pieces = stored(packing.token_pieces(docs, vocabulary(WORD_VOCABULARY)), "test-pieces")
    rows = packing.pack(pieces, spread=1, part_rows=5).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows.itertuples())
    for _, sequence in rows.groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all() and sequence["length"].sum() <= 2048
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 1
    assert packing.pack(packing.token_pieces(no_docs, vocabulary(WORD_VOCABULARY))).count() == 0


def test_two_pieces_replace_one_that_fits_worse():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # 6 and 3 leave a gap that 2 and 2 close
    assert packing.plan_bins(counts)[0] == ((6, 2, 2), 1)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 20, 140)] + 0.15 * rng.standard_normal((140, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, near[:5]]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table, shard_rows=80).collect()}
    held = np.array([v for _, v in rows], np.float32).astype(float)
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    linked = held @ held.T >= 0.9
    assert sum(got[i]["n_links"] for i in range(len(rows))) >= 0.99 * (linked.sum() - len(rows))
    assert all(got[i]["n_links"] <= linked[i].sum() - 1 for i in range(len(rows)))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in odd)
    group = simhash.roots(len(rows), *np.nonzero(linked))
    assert np.mean([got[i]["component_id"] == group[i] for i in range(len(rows))]) > 0.98


def test_suffixes_come_in_order():
    rng = random.Random(3)
    data = bytes(rng.choices(b"ab", k=200)) * 3 + b"a" * 300 + bytes(rng.choices(b"abcdefgh", k=600))
    starts = np.arange(len(data) - 99)
    order, same = sort_suffixes(np.frombuffer(data, np.uint8), starts)
    strings = [data[i : i + 100] for i in order]
    assert strings == sorted(strings) and sorted(order) == starts.tolist()
    assert all((a == b) == (p == q) for a, b, p, q in zip(strings, strings[1:], same, same[1:]))


def test_repeats_go_and_the_first_stays(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(repeats, "REACH", 5000)  # long texts then take several steps
    expected, seen = {}, set()
    for i, text in [*enumerate(texts), (None, "no id here")]:
        held = (text or "").encode()
        gone = np.zeros(len(held), bool)
        for s in range(len(held) - 99):
            gone[s : s + 100] |= held[s : s + 100] in seen
            seen.add(held[s : s + 100])
        expected[i] = np.frombuffer(held, np.uint8)[~gone].tobytes()
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert r["kept"] == expected[r["doc_id"]]
        assert len((r["text"] or "").encode()) - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])
    assert repeats.remove_repeats(no_docs).count() == 0


def test_edges_of_a_common_passage_spread_over_tasks(spark, monkeypatch):
    rng = random.Random(12)  # made up: one passage in 600 texts that differ around it, some of them only a little
    rows = [(i, f"{sentence(rng, 30)} {i % 7} {PASSAGE} {i % 5} {sentence(rng, 30)}") for i in range(600)]
    rows += [rows[5], (7, rows[8][1])]  # a repeated row, and another text under a known id
    monkeypatch.setattr(repeats, "BUSY_BYTES", 10_000, raising=False)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 8 * 10_000)
    sort_open = repeats._sort_open

    def bounded(table, length):
        size = sum(len(c) for c in table.column("content").to_pylist() if c)
        assert size < 40_000, f"{size} bytes in one task"
        return sort_open(table, length)

    monkeypatch.setattr(repeats, "_sort_open", bounded)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    places: dict[bytes, tuple[int, int]] = {}
    for i, text in rows:
        for s in range(len(text) - 99):
            window = text[s : s + 100].encode()
            places[window] = min(places.get(window, (i, s)), (i, s))
    assert len(found) == len(rows)
    for r in found:
        held = r["text"].encode()
        gone = np.zeros(len(held), bool)
        for s in range(len(held) - 99):
            gone[s : s + 100] |= places[held[s : s + 100]] != (r["doc_id"], s)
        assert r["kept"] == np.frombuffer(held, np.uint8)[~gone].tobytes()


def test_segments_match_trying_all():
    rng = random.Random(8)

    def plain(scores, at=0):  # the best segment, then the same on either side of it
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = max((s for s in ((sum(scores[a:b]), b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)) if s[0] == best[0]))
        return [*plain(scores[:a], at), (scores[a:b], at + a, at + b), *plain(scores[b:], at + b)]

    for _ in range(200):
        # Distinct powers of two apart, so that no two segments tie.
        scores = [rng.choice([-1, 1]) * rng.randint(1, 1 << 20) for _ in range(rng.randint(0, 10))]
        found = toxicity.segments(np.array(scores, float))
        assert [(a, b) for _, a, b in found] == [(a, b) for _, a, b in plain(scores)]


def test_toxic_passages_are_learned(spark):
    rng = random.Random(6)  # made up: three invented insults mark the toxic texts
    insults = ["zarkhead", "zarkheads", "blimfool"]
    rows = []
    for i in range(600):
        words = sentence(rng, 60).split()
        if toxic := i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randint(0, len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(table.where("doc_id < 400"))
    odd = [(900, None, None), (901, "", None), (902, f"{sentence(rng, 40)} Zarkheadish, BLIMFOOL! {sentence(rng, 40)}", None)]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table.where("doc_id >= 400").union(spark.createDataFrame(odd, table.schema)), model).collect()}
    assert all((found[i]["score"] >= 0.3) == bool(toxic) for i, _, toxic in rows[400:])
    assert found[900]["score"] == found[901]["score"] < 0.3 <= found[902]["score"] and found[902]["passages"]
    untaught = toxicity.learn_toxicity(table.where("false"))
    assert toxicity.score_toxicity(table, untaught).count() == 600


def test_words_of_every_labelled_document_count(spark):
    # Made up: many short texts, each with a label; one word stands in ten of them.
    docs = spark.range(250_000).selectExpr("id as doc_id", "if(id % 25000 = 7, 'blimfool', 'word') as text")
    labels = docs.selectExpr("doc_id", "int(text = 'blimfool') as toxic")
    labelled = toxicity.labelled_texts(docs, labels.union(labels.where("doc_id < 10")))
    assert {tuple(r) for r in labelled.groupBy("text", "toxic").count().collect()} == {("blimfool", 1, 10), ("word", 0, 249_990)}
    assert toxicity.log_odds(labelled)["blimfool"] > 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas().set_index("doc_id")
    kept = labels[labels.index.isin(packed["doc_id"])]
    assert len(packed) and (kept["quality"] == 1).all() and kept["toxic"].mean() < 0.05


def test_pipeline_stage_returns_columns_of_other_uses(spark):
    import corpus_pipeline

    passage = "This passage stands in two documents and is long enough to be found in the second one. " * 2
    rows = [(1, passage, "a", 1), (2, f"Before it. {passage}", "b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, Removed int")
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "").orderBy("doc_id")
    assert left.drop("n_chars").columns == docs.columns
    assert [(r["kept"], r["Removed"]) for r in left.collect()] == [("a", 1), ("b", 2)]
    assert [r["text"] for r in left.collect()] == [passage, "Before it. "]


def test_pipeline_decodes_left_texts_where_repeats_go(spark, capsys):
    import corpus_pipeline

    passage = "made-up words that two documents share from the second byte of a letter on, " * 2
    rows = [(1, f"\u00e9{passage}"), (2, f"before \u0169{passage}after"), (3, None), (4, "short \u0169")]  # both letters end in the same byte
    left = corpus_pipeline.remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: rows[0][1], 2: "before after", 3: None, 4: rows[3][1]}
    left.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "EvalPython" not in plan  # a second Python step would take a second worker per task
