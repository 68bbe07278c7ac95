"""Toxic passages as maximum-scoring segments of word log-odds.

Words are scored by how much more often they occur in toxic texts. Counts are
smoothed by Dirichlet priors along word beginnings: a word's prior is what its
longest known beginning suggests, so inflected forms share their stem's
evidence. A linear scan (Ruzzo and Tompa, 1999) finds every maximal segment of
a text. Segment scores are normalised as extreme values of texts of that
length (Karlin and Altschul, 1990), summed, and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from gapfill.llm.textbytes import LOWER, Hasher, chunks, spans, utf8

#: Labelled texts used for fitting, at most. They are chosen by a hash of their id.
FIT_ROWS = 20_000
#: Word beginnings are left out of the model where their log-odds differ less than this from those of a shorter one.
SAME_ODDS = 0.05
#: Bytes of the word beginnings that carry counts; a whole word carries its own.
STEPS = tuple(range(3, 15))
#: Occurrences from which a beginning has odds of its own; rarer ones take those of a shorter one. With 1, held-out accuracy falls.
SEEN = 3
PRIOR = 8.0
#: Subtracted from every word's log-odds, so that ordinary text has negative scores.
DRIFT = 0.35

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def _words(data: np.ndarray, offsets: np.ndarray):
    """Lower-cased letters, the span of each word, and each text's number of words."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    data[accented] += 32
    return data, *spans(_LETTER[data], offsets)


def _beginning(hasher: Hasher, starts: np.ndarray, ends: np.ndarray, step: int | None) -> np.ndarray:
    """Hashes of the words' first ``step`` bytes, or of whole words, which differ from beginnings."""
    return hasher(starts, ends) ^ np.uint64(1) if step is None else hasher(starts, starts + step)


def _count(batches):
    """Occurrences of word beginnings in texts of either label, merged over a few MB."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for at, to, part, ends in chunks(data, offsets):
            part, starts, stops, n = _words(part, ends)
            toxic, hasher = np.repeat(labels[at:to], n), Hasher(part)
            for level, step in enumerate((*STEPS, None)):
                long = np.arange(len(starts)) if step is None else np.flatnonzero(stops - starts > step)
                keys, back = np.unique(_beginning(hasher, starts[long], stops[long], step), return_inverse=True)
                both = [np.bincount(back[toxic[long] == y], minlength=len(keys)) for y in (1, 0)]
                parents = np.zeros(len(keys), dtype=np.uint64)
                word_sizes = stops[long] - starts[long]
                for k, shorter in enumerate(STEPS[:level]):
                    fits = word_sizes > shorter
                    parents[back[fits]] = _beginning(hasher, starts[long][fits], stops[long][fits], shorter)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(len(keys), level), keys.view(np.int64), parents.view(np.int64), *both)],
                    ["level", "key", "parent", "toxic", "clean"],
                )


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first word, last word + 1, score.

    Each word is looked at once; only words with a positive score take a step
    in Python.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last with a lower sum before
    positive = np.flatnonzero(scores > 0)
    for i, left, right in zip(positive.tolist(), sums[positive].tolist(), sums[positive + 1].tolist()):
        start, j = i, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append((start, i + 1, left, right, j))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    keys: np.ndarray  # sorted hashes of word beginnings
    odds: np.ndarray  # their log-odds
    scale: float = 1.0  # Karlin and Altschul's lambda
    level: float = 0.0  # and log K
    slope: float = 1.0
    intercept: float = 0.0

    def word_scores(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Each word's log-odds by its longest known beginning, less the drift."""
        hasher = Hasher(data)
        words = hasher(starts, stops)
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        _, first, back = np.unique(words, return_index=True, return_inverse=True)
        starts, stops = starts[first], stops[first]
        out = np.zeros(len(first))
        if len(self.keys):
            for step in (*STEPS, None):
                long = np.arange(len(starts)) if step is None else np.flatnonzero(stops - starts > step)
                keys = _beginning(hasher, starts[long], stops[long], step)
                row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                hit = self.keys[row] == keys
                out[long[hit]] = self.odds[row[hit]]
        out = out[back]
        out[again] = 0  # a word said over and over is one piece of evidence
        return out - DRIFT

    def evidence(self, found: list[tuple[int, int, float]], n: int) -> tuple[list[tuple[int, int, float]], float]:
        """The segments that chance would rarely give in ``n`` words, and the sum of their normalised scores."""
        least = np.log(max(n, 1)) + self.level
        found = [(a, b, self.scale * s - least) for a, b, s in found if self.scale * s > least]
        return found, sum(s for _, _, s in found)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -30, 30)))


def _log_odds(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log-odds of word beginnings, each from its parent's share of toxic texts.

    A beginning that says the same as the shorter one that would stand in for it is left out.
    """
    if not len(counts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0)
    counts = counts.sort_by("level")
    whole = counts["level"].to_numpy() == len(STEPS)
    toxic, clean = (int(counts[k].to_numpy()[whole].sum()) for k in ("toxic", "clean"))
    root = (toxic + 0.5) / (toxic + clean + 1)
    share: dict[int, float] = {}
    for key, parent, toxic, clean in zip(*(counts[k].to_pylist() for k in ("key", "parent", "toxic", "clean"))):
        share[key] = (toxic + PRIOR * share.get(parent, root)) / (toxic + clean + PRIOR)
    keys = np.fromiter(share, dtype=np.int64, count=len(share))
    p = np.clip(np.fromiter(share.values(), dtype=np.float64, count=len(share)), 1e-6, 1 - 1e-6)
    odds = np.log(p / (1 - p)) - np.log(root / (1 - root))
    used: dict[int, float] = {}
    kept = np.zeros(len(keys), dtype=bool)
    for row, (key, parent, own) in enumerate(zip(keys.tolist(), counts["parent"].to_pylist(), odds.tolist())):
        shorter = used.get(parent)
        kept[row] = shorter is None or abs(own - shorter) >= SAME_ODDS
        used[key] = own if kept[row] else shorter
    keys, odds = keys.view(np.uint64)[kept], odds[kept]
    order = np.argsort(keys)
    return keys[order], odds[order]


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit to the columns ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    Without rows of both labels every text scores the share of label 1 (0.5
    without any row).
    """
    schema = "level int, key long, parent long, toxic long, clean long"
    counts = labelled.mapInArrow(_count_cast, schema).groupBy("level", "key")
    counts = counts.agg(F.max("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    model = ToxicityModel(*_log_odds(counts.where(F.col("toxic") + F.col("clean") >= SEEN).toArrow()))
    rows = labelled.mapInArrow(_measured(model, lambda found, n: max((s for _, _, s in found), default=0.0)), "label int, n int, value double").toArrow()
    labels, n = rows["label"].to_numpy(), np.maximum(rows["n"].to_numpy(), 1)
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
        model.slope, model.intercept = 0.0, float(np.log(share / (1 - share)))
        return model
    # The best segment of a clean text follows an extreme-value law: scale from its spread, level from its mean.
    best = rows["value"].to_numpy()
    clean = labels == 0
    model.scale = float(np.clip(np.pi / np.sqrt(6) / max(best[clean].std(), 1e-3), 0.5, 3))
    model.level = float((model.scale * best - np.log(n))[clean].mean() - 0.5772)
    rows = labelled.mapInArrow(_measured(model, lambda found, n: model.evidence(found, n)[1]), "label int, n int, value double").toArrow()
    model.slope, model.intercept = _logistic(np.log1p(rows["value"].to_numpy()), rows["label"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method."""
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def _count_cast(batches):
    for batch in _count(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), *batch.columns[1:]], batch.schema.names)


def _texts(batches, position: int, model: ToxicityModel):
    """Word scores of each text, batch by batch."""
    for batch in batches:
        data, offsets = utf8(batch.column(position))
        out = []
        for _, _, part, ends in chunks(data, offsets):
            part, starts, stops, n = _words(part, ends)
            scores = model.word_scores(part, starts, stops)
            out += np.split(scores, np.cumsum(n)[:-1])
        yield batch, out


def _measured(model: ToxicityModel, measure: Callable[[list[tuple[int, int, float]], int], float]):
    """Each text's label, number of words, and one number that ``measure`` takes from all its segments."""

    def run(batches):
        for batch, texts in _texts(batches, 0, model):
            values = pa.array([float(measure(segments(x), len(x))) for x in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([len(x) for x in texts], pa.int32()), values], ["label", "n", "value"])

    return run


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``passages``.

    ``passages`` lists every significant toxic passage as its first word, last
    word + 1 and normalised score; words are runs of letters. ``labels`` has
    ``id_col`` and ``label_col``; at most ``fit_rows`` of its rows are used.
    Null and empty texts have no passages and get the lowest score. Existing
    columns stay; ones named like the new ones are replaced.
    """
    docs = docs.drop("score", "passages")
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "label").limit(fit_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "_id").select("text", "label")
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled))
    position = next(k for k, c in enumerate(docs.columns) if c.lower() == text_col.lower())
    passage = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())])
    schema = StructType([*docs.schema, StructField("score", DoubleType()), StructField("passages", ArrayType(passage))])

    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch, texts in _texts(batches, position, model.value):
            found = [model.value.evidence(segments(x), len(x)) for x in texts]
            score = model.value.probability(np.array([e for _, e in found]))
            passages = pa.array([[{"start": a, "end": b, "score": s} for a, b, s in f] for f, _ in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), passages], schema.names)

    return docs.mapInArrow(run, schema)
