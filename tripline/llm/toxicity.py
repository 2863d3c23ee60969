"""Toxic passages as maximum-scoring segments of token log-odds.

Each word carries the log-odds of appearing in toxic rather than in other
documents, with a Dirichlet prior taken from all labelled documents so that
rare words stay near zero.  Words are also known by their first letters, which
covers inflected and compounded forms never seen in training.  A linear scan
finds every maximal segment of high total score in a text.  How large a score
chance alone produces in a text of some length follows an extreme-value law;
its parameters, fitted on the other documents, turn scores into a calibrated
chance of the toxic label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.texts import text_slices
from tripline.operators.storage import stored

PREFIXES = (4, 5, 6, 7)
EDGES = " .,;:!?#$%&*|<>()[]{}\"'+-=/\\_~^@`"
#: Score of a word without evidence, so that passages end where toxic words do.
NEUTRAL = -0.25


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _count_words(labelled: DataFrame) -> DataFrame:
    """``word, toxic, other``: labelled documents of each kind that hold the word."""

    def count(batches):
        for batch in text_slices(batches, max_bytes=4 << 20):  # many texts share one tally
            tally: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for word in {w.strip(EDGES) for w in set(words(text))}:
                    tally.setdefault(word, [0, 0])[1 - toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(tally), pa.string()),
                    pa.array([n[0] for n in tally.values()], pa.int64()),
                    pa.array([n[1] for n in tally.values()], pa.int64()),
                ],
                ["word", "toxic", "other"],
            )

    counted = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic bigint, other bigint")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def log_odds(labelled: DataFrame, prior: float = 0.05, least_z: float = 3.0) -> dict[str, float]:
    """Log-odds of tokens whose evidence is at least ``least_z`` standard deviations from none.

    Tokens are whole words and, ending in ``*``, their first letters.  Counts
    cover all of ``labelled``; the prior weighs as much as ``prior`` times all
    of them, spread as the words are overall.  Every token with that much
    evidence is part of the model, which grows with the vocabulary and not
    with the number of texts.
    """
    counted = stored(_count_words(labelled).where("word != ''"), "word-counts")
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES]
    tokens = (
        counted.select(F.explode(F.array_compact(F.array("word", *stems))).alias("token"), "toxic", "other")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic + other > 2")
    )
    sums = counted.agg(F.sum("toxic").alias("t"), F.sum("other").alias("o")).first()
    n_toxic, n_other = float(sums["t"] or 1), float(sums["o"] or 1)
    expected, weight = (F.col("toxic") + F.col("other")) * F.lit(prior), prior * (n_toxic + n_other)
    in_toxic, in_other = F.col("toxic") + expected, F.col("other") + expected
    odds = F.log(in_toxic / (F.lit(n_toxic + weight) - in_toxic)) - F.log(in_other / (F.lit(n_other + weight) - in_other))
    z = odds / F.sqrt(1 / in_toxic + 1 / in_other)
    kept = tokens.select("token", odds.alias("odds"), z.alias("z")).where(F.abs("z") >= least_z)
    return {r["token"]: r["odds"] for r in kept.collect()}


class WordScores(dict):
    """Score of each word as it is first met: that of the longest token known for it."""

    def __init__(self, odds: dict[str, float], most: int = 500_000):
        super().__init__()
        self.odds, self.most = odds, most

    def __missing__(self, word: str) -> float:
        bare = word.strip(EDGES)
        found = self.odds.get(bare)
        for n in reversed(PREFIXES):
            if found is None and len(bare) > n:
                found = self.odds.get(f"{bare[:n]}*")
        score = NEUTRAL if found is None else found if found > 0 else found + NEUTRAL
        if len(self) < self.most:
            self[word] = score
        return score


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, start, end), in order, by the linear scan of Ruzzo and Tompa.

    Only positive words can open or close a segment, so the scan visits those
    and takes what lies between from running totals.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, start, end, last one before with a lower total
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = float(total[i]), float(total[i + 1]), i
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= after:
                found.append((before, after, start, i + 1, at))
                break
            before, start, lower = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = lower
    return [(after - before, start, end) for before, after, start, end, _ in found]


@dataclass(frozen=True)
class Toxicity:
    """``decay`` and ``scale`` are the extreme-value law's; ``weights`` turn its figures into a chance."""

    odds: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    weights: tuple[float, ...] = (-3.0, 0.5, 1.0)

    def figures(self, found: list[tuple[float, int, int]], length: int) -> tuple[float, float]:
        """How far the best segment lies beyond chance, and the joint surprise of all that do."""
        chance = math.log(self.scale * max(length, 1))
        beyond = [self.decay * score - chance for score, *_ in found]
        return max(beyond, default=-chance), math.log1p(sum(x for x in beyond if x > 0))

    def chance(self, figures: np.ndarray) -> np.ndarray:
        linear = self.weights[0] + figures @ np.array(self.weights[1:])
        return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))


def _extreme_value(best: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """``decay`` and ``scale`` of the law of best scores in texts of these lengths, from its mean and spread."""
    decay = float(np.clip(math.pi / (math.sqrt(6) * max(best.std(), 1e-3)), 0.1, 10.0))
    return decay, math.exp(decay * best.mean() - np.log(np.maximum(lengths, 1)).mean() - np.euler_gamma)


def _fit_chance(x: np.ndarray, y: np.ndarray, decision: float) -> tuple[float, ...]:
    """Logistic weights by Newton steps, shifted so that the best F1 on ``y`` falls at chance ``decision``."""
    design = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        bent = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(bent, design.T @ (y - p) - 1e-2 * w)
    linear = design @ w
    order = np.argsort(-linear)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    best = int(np.argmax(f1))
    after = linear[order[min(best + 1, len(y) - 1)]]
    w[0] += math.log(decision / (1 - decision)) - (linear[order[best]] + after) / 2
    return tuple(w)


def learn_toxicity(labelled: DataFrame, sample_rows: int = 20_000, decision: float = 0.3) -> Toxicity:
    """A model from documents with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Word counts cover all of ``labelled``; the extreme-value law and the final
    weights are fitted on about ``sample_rows`` of them, drawn by a hash of the id.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    odds = log_odds(labelled)
    rows = labelled.count()
    share = min(1.0, sample_rows / max(rows, 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(1_000_000))
    sample = labelled.where(drawn < int(1e6 * share))

    def measure(batches):
        scores = WordScores(odds)
        for batch in text_slices(batches):
            rows = [[scores[w] for w in words(t)] for t in batch.column("text").to_pylist()]
            best = [segments(np.array(r, float)) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([[s for s, *_ in b] for b in best], pa.list_(pa.float64())),
                ],
                ["toxic", "length", "scores"],
            )

    table = sample.select("text", "toxic").mapInArrow(measure, "toxic int, length bigint, scores array<double>").toPandas()
    if table["toxic"].nunique() < 2:
        return Toxicity(odds)
    clean = table[table["toxic"] == 0]
    best = clean["scores"].map(lambda found: max(found, default=0.0)).to_numpy(float)
    decay, scale = _extreme_value(best, clean["length"].to_numpy(float))
    model = Toxicity(odds, decay, scale)
    x = np.array([model.figures([(s, 0, 0) for s in row], n) for row, n in zip(table["scores"], table["length"])])
    return replace(model, weights=_fit_chance(x, table["toxic"].to_numpy(float), decision))


def _scored(texts: list[str | None], scores: WordScores, model: Toxicity) -> tuple[np.ndarray, list[list[dict]]]:
    """The chance of the toxic label for each text, and its segments beyond chance."""
    figures, passages = [], []
    for text in texts:
        row = np.fromiter(map(scores.__getitem__, words(text)), float)
        found = segments(row)
        figures.append(model.figures(found, len(row)))
        limit = math.log(model.scale * max(len(row), 1))
        passages.append([{"start": a, "end": b, "score": s} for s, a, b in found if model.decay * s > limit])
    return model.chance(np.array(figures, float).reshape(-1, 2)), passages


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, score, passages`` for every row.

    ``score`` is the chance of the toxic label; ``passages`` are the segments
    that lie beyond chance, as word positions (start, end) with their score.
    Null and empty texts have no passage and the score that the model gives to
    none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the tokens kept in the model
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        scores = WordScores(shared.value.odds)
        for batch in text_slices(batches):
            chance, passages = _scored(batch.column("text").to_pylist(), scores, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chance), pa.array(passages, passage)], ["doc_id", "score", "passages"]
            )

    fields = "array<struct<start:int,end:int,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages {fields}")


def drop_toxic(docs: DataFrame, model: Toxicity, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose score stays below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        scores = WordScores(shared.value.odds)
        for batch in text_slices(batches):
            chance, _ = _scored(batch.column("text").to_pylist(), scores, shared.value)
            yield batch.filter(pa.array(chance < threshold))

    return docs.mapInArrow(keep, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of all documents that ``labels`` covers; toxic if any label of the document says so."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the documents, too many to send to every task; hashing them spares sorting the texts.
    return docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id")
