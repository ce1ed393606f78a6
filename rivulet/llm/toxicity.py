"""Tag toxic spans with a linear-chain conditional random field and score documents.

Labels are given per document, so tokens are labelled first: a word is marked if
it is far more frequent in toxic than in clean documents of the sample, and its
occurrences in toxic documents are the toxic tokens.  The chain learns a weight
for each marked word and for moving between clean and toxic tokens, from windows
around marked words.  Forward-backward passes over the whole text then give the
probability of each marked token to be toxic; tokens above one half are the
offending offsets, and a logistic model turns the sum, the greatest and the
density of these probabilities into the document's score.

Most tokens are unmarked and look the same to the chain.  A run of them is one
power of a 2x2 matrix, so long texts cost little and lose nothing.

The model is fitted on at most ``SAMPLE`` labelled documents of each class and
``SAMPLE_CHARS`` characters of their texts, chosen by a hash of their id; every
marked word of these texts counts.  Defined results for odd rows: null and empty texts
get the score of a text without marked words; equal rows get equal scores;
without labels of both classes every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, stored

SAMPLE, SAMPLE_CHARS = 2000, 20_000_000
REACH = 10
LIFT = 8.0
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.02
TOKEN = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    forms: dict[str, int]  # marked words in three spellings, numbered from 1
    emission: np.ndarray  # weight of the toxic state for each marked word; 0 is any other token
    moves: np.ndarray  # weight of each pair of neighbouring states
    calibration: np.ndarray  # weights of 1, sum, greatest and density

    def marginals(self, marks: list[int], at: list[int], tokens: int) -> np.ndarray:
        """Probability to be toxic of each marked token; ``at`` are their places."""
        plain = np.exp(self.moves + np.array([0.0, self.emission[0]]))
        values, vectors = np.linalg.eig(plain)
        lead = int(np.argmax(np.abs(values)))
        ratio, inverse = (values / values[lead]).real, np.linalg.inv(vectors)
        gaps = np.diff([-1, *at, tokens]) - 1
        runs = ((vectors[None] * ratio[None, None] ** gaps[:, None, None]) @ inverse).real  # plain ** gap, up to a factor
        steps = [runs[k] @ np.exp(self.moves + np.array([0.0, self.emission[m]])) for k, m in enumerate(marks)]
        forward, backward = [np.array([1.0, 0.0])], [runs[-1].sum(1)]
        for step in steps:
            ahead = forward[-1] @ step
            forward.append(ahead / ahead.sum())
        for step in reversed(steps[1:]):
            behind = step @ backward[-1]
            backward.append(behind / behind.sum())
        both = np.array(forward[1:]) * np.array(backward[::-1])
        return both[:, 1] / both.sum(1)

    def tagged(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Score of a text and the (start, end) of its toxic tokens in code points."""
        tokens = TOKEN.findall(text or "")
        forms = self.forms
        at = [i for i, token in enumerate(tokens) if token in forms]
        if not at:
            return self._score(np.zeros(1), len(tokens)), []
        toxic = self.marginals([forms[tokens[i]] for i in at], at, len(tokens))
        wanted = {i for i, p in zip(at, toxic, strict=True) if p >= 0.5}
        spans = [m.span() for i, m in enumerate(TOKEN.finditer(text)) if i in wanted] if wanted else []
        return self._score(toxic, len(tokens)), spans

    def _score(self, toxic: np.ndarray, tokens: int) -> float:
        return float(_sigmoid(_summary(toxic, tokens) @ self.calibration))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summary(toxic: np.ndarray, tokens: int) -> np.ndarray:
    return np.array([1.0, np.log1p(toxic.sum()), toxic.max(), min(1.0, 20 * toxic.sum() / (tokens + 20))])


def _marked_words(texts: list[set[str]], labels: np.ndarray) -> list[str]:
    toxic, clean = (Counter(w for words, y in zip(texts, labels, strict=True) if y == k for w in words) for k in (1, 0))
    n_toxic, n_clean = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    return sorted(w for w, n in toxic.items() if n >= max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic) and n / n_toxic >= LIFT * (clean[w] + 0.5) / n_clean)


def _fit_chain(windows: np.ndarray, states: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of words and moves that make the ``states`` of the ``windows`` likeliest; equal windows are worked out once."""
    both, times = np.unique(np.hstack([windows, states]), axis=0, return_counts=True)
    windows, states = np.hsplit(both, 2)
    often = times[:, None].astype(float)
    emission, moves = np.zeros(words + 1), np.zeros((2, 2))
    length, n = windows.shape[1], len(windows)
    pairs = np.array([[(((states[:, :-1] == a) & (states[:, 1:] == b)) * often).sum() for b in (0, 1)] for a in (0, 1)])
    seen = np.bincount(windows.ravel(), weights=(states * often).ravel(), minlength=words + 1)
    speed_e, speed_m = np.zeros_like(emission), np.zeros_like(moves)
    for _ in range(150):
        local = np.stack([np.ones(windows.shape), np.exp(emission[windows])], -1)
        step = np.exp(moves)
        ahead, behind = np.empty((length, n, 2)), np.ones((length, n, 2))
        ahead[0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ step) * local[:, t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[t] = (behind[t + 1] * local[:, t + 1]) @ step.T
            behind[t] /= behind[t].sum(1, keepdims=True)
        both = ahead * behind
        toxic = (both[..., 1] / both.sum(-1)).T
        joint = ahead[:-1, :, :, None] * step * (behind[1:] * local[:, 1:].transpose(1, 0, 2))[:, :, None, :]
        expected = (joint / joint.sum((2, 3), keepdims=True) * often[None, :, :, None]).sum((0, 1))
        slope_e = (seen - np.bincount(windows.ravel(), weights=(toxic * often).ravel(), minlength=words + 1)) - 0.5 * emission
        slope_m = (pairs - expected) - 0.5 * moves
        speed_e, speed_m = speed_e + slope_e**2, speed_m + slope_m**2  # step sizes adapt to each weight
        emission += slope_e / np.sqrt(speed_e + 1e-9) * 0.7
        moves += slope_m / np.sqrt(speed_m + 1e-9) * 0.7
    return emission, moves


def _fit_scores(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    found = np.zeros(features.shape[1])
    for _ in range(25):
        p = _sigmoid(features @ found)
        slope = features.T @ (weights * (labels - p)) - 0.1 * found
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(found))
        found += np.linalg.solve(curve, slope)
    return found


def fit_toxicity(texts: list[str | None], labels: list[int], toxic_share: float) -> ToxicityModel:
    """Fit on labelled texts; ``toxic_share`` is the share of toxic labels outside the sample."""
    known = np.array(labels, float)
    if not 0 < known.sum() < len(known):
        odds = np.log(toxic_share / (1 - toxic_share)) if 0 < toxic_share < 1 else 30.0 * (1 if toxic_share else -1)
        return ToxicityModel({}, np.zeros(1), np.zeros((2, 2)), np.array([odds, 0.0, 0.0, 0.0]))
    tokens = [TOKEN.findall(t or "") for t in texts]
    words = _marked_words([{t.lower() for t in some} for some in tokens], known)
    forms = {form: i for i, w in enumerate(words, 1) for form in (w, w.capitalize(), w.upper())}
    windows, states = [], []
    for some, label in zip(tokens, known, strict=True):
        marks = np.pad(np.array([forms.get(t, 0) for t in some], np.int64), REACH)
        for i in [*np.flatnonzero(marks), *([] if label else [REACH])]:
            window = marks[max(0, i - REACH) : i + REACH + 1]
            windows.append(np.pad(window, (0, 2 * REACH + 1 - len(window))))
            states.append((windows[-1] > 0) * int(label))
    model = ToxicityModel(forms, *_fit_chain(np.array(windows), np.array(states), len(words)), np.zeros(4))
    rows = []
    for some in tokens:
        at = [i for i, t in enumerate(some) if t in forms]
        rows.append(_summary(model.marginals([forms[some[i]] for i in at], at, len(some)) if at else np.zeros(1), len(some)))
    share = known.mean()
    weights = np.where(known == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    model.calibration = _fit_scores(np.array(rows), known, weights)
    return model


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on at most ``sample`` documents of each class of ``labels`` (doc_id, toxic), with ``chars`` characters in all."""
    labels = labels.filter("toxic is not null")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = labels.filter("toxic = 1").orderBy(order, "doc_id").limit(sample).union(
        labels.filter("toxic = 0").orderBy(order, "doc_id").limit(sample)
    )
    some = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    so_far = Window.partitionBy("toxic").orderBy(order, "doc_id", F.xxhash64("text"))  # the sample alone
    within = some.withColumn("upto", F.sum(F.coalesce(F.length("text"), F.lit(0))).over(so_far)).filter(F.col("upto") <= chars // 2)
    rows = within.select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def with_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts`` without their text, with ``score`` and ``toxic_spans`` (start, end)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    others = [c for c in texts.columns if c not in ("text", "score", "toxic_spans")]
    schema = texts.select(*others, F.lit(0.0).alias("score"), F.array().cast("array<struct<start:int,end:int>>").alias("toxic_spans")).schema
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.tagged(text.as_py()) for text in batch.column("text")]
            spans = [[{"start": a, "end": b} for a, b in some] for _, some in found]
            columns = [*[batch.column(c) for c in others], pa.array([s for s, _ in found], pa.float64()), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "score", "toxic_spans"])

    return texts.mapInArrow(tag, schema)


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of one fifth of them are never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(_fold("doc_id") != 0)
    scored = with_toxicity(documents, fit_on_labels(documents, labels))
    return scored.select(
        "doc_id", (F.coalesce(_fold("doc_id"), F.lit(1)) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans"
    )
