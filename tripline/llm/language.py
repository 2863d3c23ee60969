"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte sequences, weighted by TF-IDF and
scaled to length one.  Each language is described by a few centroids, found by
clustering some of its documents, because one average blurs the kinds of text
a language holds.  The prediction is the language of the centroid with the
highest cosine; a text too far from all of them is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.texts import text_slices, utf8

BUCKETS = 4096
UNDETERMINED = "und"
#: Rows turned into dense vectors at once.
ROWS_AT_ONCE = 1000

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65], _FOLD[91:97], _FOLD[123:128] = 32, 32, 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Occurrences of each bucket of three-byte sequences, one row per text; digits and signs count as blanks."""
    data, offsets = utf8(texts)
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, BUCKETS), np.float32)
    folded = _FOLD[data]
    mixed = (folded[:-2] * np.uint32(0x9E3779B1)) ^ (folded[1:-1] * np.uint32(0x85EBCA77)) ^ (folded[2:] * np.uint32(0xC2B2AE3D))
    bucket = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    flat = np.bincount(owner[:-2][inside] * BUCKETS + bucket[inside], minlength=rows * BUCKETS)
    return flat.reshape(rows, BUCKETS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(ngram_counts(texts)) * idf)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    seen = np.concatenate(([0], np.cumsum(_LETTER[data])))
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


@dataclass(frozen=True)
class Languages:
    """Centroids (rows of length one), the language of each, and the weight of each bucket."""

    names: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    max_distance: float = 0.85


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids by cosine k-means, started from rows far from each other."""
    chosen = [vectors.mean(0)]
    while len(chosen) < min(clusters, len(vectors)) + 1:
        nearest = (vectors @ _unit(np.array(chosen)).T).max(1)
        chosen.append(vectors[int(np.argmin(nearest))])
    centroids = _unit(np.array(chosen[1:]))
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, 1)
        centroids = _unit(np.array([vectors[nearest == c].mean(0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


def _inverse_frequency(docs: DataFrame) -> np.ndarray:
    """Weight of each bucket from the number of documents that hold it, over all of ``docs``."""

    def count(batches):
        rows, held = 0, np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, max_rows=ROWS_AT_ONCE):
            rows, held = rows + batch.num_rows, held + (ngram_counts(batch.column("text")) > 0).sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, BUCKETS), pa.int32()), pa.array(np.append([rows], held))], ["bucket", "docs"]
        )

    counted = docs.select("text").mapInArrow(count, "bucket int, docs bigint").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    table = dict(counted.toPandas().itertuples(index=False))
    total = table.pop(-1, 0)
    held = np.array([table.get(b, 0) for b in range(BUCKETS)], float)
    return (np.log((1 + total) / (1 + held)) + 1).astype(np.float32)


def learn_languages(docs: DataFrame, clusters: int = 4, sample_rows: int = 1000) -> Languages:
    """Centroids from ``docs`` with ``doc_id``, ``text`` and a non-null ``lang``.

    Bucket weights come from all documents; about ``sample_rows`` documents per
    language, drawn by a hash of their ids, are clustered.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    idf = _inverse_frequency(docs)
    rows = docs.groupBy("lang").count()
    share = F.lit(1e6 * sample_rows) / F.col("count")
    sample = docs.join(F.broadcast(rows), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    def fit(table: pa.Table) -> pa.Table:
        slices = text_slices(table.select(["text"]).to_batches(), max_rows=ROWS_AT_ONCE)
        vectors = np.concatenate([_vectors(part.column("text"), idf) for part in slices])
        centroids = _cluster(vectors, clusters)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centroids), "centroid": list(centroids)})

    found = sample.groupBy("lang").applyInArrow(fit, "lang string, centroid array<float>").toPandas().sort_values("lang", kind="stable")
    centroids = np.stack(found["centroid"]) if len(found) else np.zeros((0, BUCKETS), np.float32)
    return Languages(found["lang"].tolist(), centroids.astype(np.float32), idf)


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row.

    ``score`` is the cosine to the nearest centroid.  A text that is null or
    has no letter, and any text when no language was learned, is ``und`` with
    score 0.  ``rejected`` marks texts farther than ``max_distance`` (one minus
    the cosine) from every centroid, whose prediction is a mere guess.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # a few centroids per language

    def predict(batches):
        known = shared.value
        for batch in text_slices(batches, max_rows=ROWS_AT_ONCE):
            texts = batch.column("text")
            sure = _has_letter(texts) & bool(known.names)
            cosine = _vectors(texts, known.idf) @ known.centroids.T if known.names else np.zeros((len(texts), 1))
            best = cosine.argmax(1)
            score = np.where(sure, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(float)
            names = [known.names[i] if ok else UNDETERMINED for i, ok in zip(best, sure)]
            far = 1 - score > known.max_distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(far)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id; the same on every run."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))
