"""Licence scans against a word-by-word comparison with every template at every place."""

import re

from tripline.llm.licenses import PHRASES, TEMPLATES, LicenseIndex, scan_licenses, word_frequency, words

MIT, ISC = (next(text for label, text, _ in TEMPLATES if label == wanted) for wanted in ("mit", "isc"))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text):
    own = plain_words(text)
    stands = lambda phrase, within: [i for i in range(len(within)) if within[i : i + len(phrase)] == phrase]
    places = {phrase: stands(phrase.split(), own) for phrase in PHRASES}
    base = {PHRASES[p] for p, at in places.items() if at}
    labels, score = set(base), float(bool(base))
    for label, template, key_phrases in TEMPLATES:
        wanted = plain_words(template)
        for start in range(-len(wanted), len(own)):
            held = own[max(start, 0) : max(start + len(wanted), 0)]
            share = sum(0 <= start + i < len(own) and own[start + i] == w for i, w in enumerate(wanted)) / len(wanted)
            if share >= 0.8 and all(stands(plain_words(p), held) for p in key_phrases):
                labels.add(label)
                score = max(score, share)
    at = sorted(i for found in places.values() for i in found)
    ends = (at[0], at[-1]) if at else (None, None)
    return (len(own), len(at), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score)


def changed(text: str, *at: int) -> str:
    """``text`` with the words at these positions replaced."""
    held = text.split()
    for i in at:
        held[i] = "changed"
    return " ".join(held)


def test_scan_equals_a_plain_comparison(spark):
    texts = [
        None, "", "mit", "The MIT License, the mit-license and the Apache\n * License", "mit licenses; General Public\tLicense général",
        f"/* {MIT} */", f"Überschrift {changed(MIT, 20, 30, 40)} {ISC}", changed(MIT, *range(30, 50)), changed(MIT, 3), changed(ISC, 2, 4, 28),
        MIT[40:], ISC[15:], "Licensed under CC BY-NC 4.0.", "licensed under CC BY-NC-SA 4.0", *(text for _, text, _ in TEMPLATES),
        "permission " * 500 + ISC, "x y " * 20_000,
    ]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts + texts[:6])], "doc_id long, text string, labels string")
    found = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(docs.repartition(3)).collect()}
    assert found == {i: plain_scan(t) for i, t in enumerate(texts + texts[:6])}
    assert all(label in found[i + 14][5].split(",") for i, (label, _, _) in enumerate(TEMPLATES))


def test_rare_words_come_first_in_the_index(spark):
    docs = spark.createDataFrame([("free copy",), ("free",), (None,)], "text string")
    frequency = word_frequency(docs)
    assert frequency[b"free"] == 2 and frequency[b"copy"] == 1 and frequency[b"obtaining"] == 0
    index = LicenseIndex(frequency)
    for template in index.templates:
        often = [frequency[list(index.numbers)[word - 1]] for word, _ in template.postings]
        assert often == sorted(often) and template.least_votes == 2


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert words("Ünder The-Licence".encode()) == ["Ünder".encode(), b"the", b"licence"]
