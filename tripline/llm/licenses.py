"""Finding licence statements in files by their rare words.

A template is a passage that a licence asks to be kept word for word.  Few of
its words are rare in a corpus, so templates are indexed under their rarest
words, each with its position.  Every such word met in a file points to where
the template would have to begin; a template is compared with the file only
where enough of its rare words point to the same place.  The index holds so
many words of each template that a passage similar enough can't avoid it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.texts import text_slices, utf8

#: Turns every byte that belongs to no word into a space and A-Z into lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Words that name a licence wherever they stand together, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices as (label, text, phrases that must stand in it unchanged).
TEMPLATES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
        ("source and binary forms", "are permitted provided that"),
    ),
    (
        "apache",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with the license", "apache org licenses"),
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ("is free software", "gnu general public license"),
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        ("is free software", "lesser general public license"),
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ("mozilla public license",),
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software",
        ("unencumbered software released into the public domain",),
    ),
    ("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    (
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons attribution sharealike",),
    ),
    (
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
]


def words(text: bytes) -> list[bytes]:
    """Lower-cased words: stretches of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def phrase_places(numbers: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the word numbers of ``phrase`` stand one after another."""
    if len(numbers) < len(phrase):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(numbers[: len(numbers) - len(phrase) + 1] == phrase[0])
    for step, word in enumerate(phrase[1:], 1):
        at = at[numbers[at + step] == word]
    return at


@dataclass
class Template:
    label: str
    words: np.ndarray
    key_phrases: list[np.ndarray]
    postings: list[tuple[int, int]]  # (word, position), rarest first
    least_votes: int


class LicenseIndex:
    """Templates by the positions of the words that are rarest in a corpus.

    ``frequency`` gives the number of documents that hold a word.  A passage
    counts as a template if at least ``similar`` of its words stand in place.
    """

    def __init__(self, frequency: dict[bytes, int], templates=TEMPLATES, phrases=PHRASES, similar: float = 0.8):
        known = sorted({w for t in [*phrases, *(t for _, t, _ in templates)] for w in words(t.encode())})
        self.numbers = {word: n for n, word in enumerate(known, 1)}  # 0: a word of no licence
        number = lambda text: np.array([self.numbers.get(w, 0) for w in words(text.encode())], np.int32)
        self.phrases = [(number(phrase), label) for phrase, label in phrases.items()]
        self.similar = similar
        self.templates = []
        for label, text, key_phrases in templates:
            own = number(text)
            may_differ = int(len(own) * (1 - similar) + 1e-9)
            # Two more than may differ, so that two at least agree on the place of a similar passage.
            rare = sorted(range(len(own)), key=lambda at: (frequency.get(known[own[at] - 1], 0), at))[: may_differ + 2]
            postings = [(int(own[at]), at) for at in rare]
            self.templates.append(Template(label, own, [number(p) for p in key_phrases], postings, len(postings) - may_differ))

    def number_words(self, text: bytes) -> np.ndarray:
        found = words(text)
        return np.fromiter((self.numbers.get(w, 0) for w in found), np.int32, len(found))

    def _coverage(self, template: Template, text: np.ndarray, places: dict[int, np.ndarray]) -> float:
        """The greatest share of the template's words that stand in place; 0 without its key phrases."""
        begins = [places[word] - at for word, at in template.postings if word in places]
        if not begins:
            return 0.0
        begin, votes = np.unique(np.concatenate(begins), return_counts=True)
        best = 0.0
        for start in begin[votes >= template.least_votes].tolist():
            left = max(start, 0)
            held = text[left : start + len(template.words)]
            share = np.count_nonzero(held == template.words[left - start : left - start + len(held)]) / len(template.words)
            if share >= self.similar and share > best and all(len(phrase_places(held, p)) for p in template.key_phrases):
                best = share
        return best

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str], set[str], float]:
        """Number of words, places of phrases, labels of phrases, all labels, and the greatest share of a template found."""
        numbers = self.number_words(text)
        found = [(phrase_places(numbers, phrase), label) for phrase, label in self.phrases]
        base = {label for at, label in found if len(at)}
        spots = np.flatnonzero(numbers)
        order = np.argsort(numbers[spots], kind="stable")
        met, first = np.unique(numbers[spots][order], return_index=True)
        places = dict(zip(met.tolist(), np.split(spots[order], first[1:])))
        labels, score = set(base), float(bool(base))
        for template in self.templates:
            if share := self._coverage(template, numbers, places):
                labels.add(template.label)
                score = max(score, share)
        return len(numbers), np.concatenate([at for at, _ in found]), base, labels, score


def word_frequency(docs: DataFrame, templates=TEMPLATES) -> dict[bytes, int]:
    """In how many of all ``docs`` each word of the templates stands. As many numbers as templates have words."""
    wanted = frozenset(w for _, text, _ in templates for w in words(text.encode()))

    def count(batches):
        total = dict.fromkeys(wanted, 0)
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            held = data.tobytes()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for word in wanted.intersection(words(held[a:b])):
                    total[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Licences stated in each document: ``doc_id`` and what stands in its whole text.

    ``n_words``: words; ``n_base``: places of the index's phrases, with the
    first and last of them (words from 0, null if there is none) in
    ``first_word`` and ``last_word``; ``base_labels`` and ``labels``: labels of
    phrases, and those with the templates' labels, sorted and comma-joined;
    ``score``: 1 where a phrase names a licence, else the greatest share of a
    template's words found in place.  A null text is empty.  Other columns are
    not read, and repeated rows are returned each.
    """
    own = index or LicenseIndex(word_frequency(docs))
    shared = docs.sparkSession.sparkContext.broadcast(own)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        index = shared.value
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            held, rows = data.tobytes(), []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                n_words, at, base, labels, score = index.scan(held[a:b])
                first, last = (int(at.min()), int(at.max())) if len(at) else (None, None)
                rows.append((n_words, len(at), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )
