"""Tell the language of a text by a bidirectional gated recurrent network over its bytes.

A text is cut into windows of ``WINDOW`` bytes, which the network reads side by
side, forwards and backwards.  At each byte the two states together give the
probability of every language; the mean over all bytes of the text is that of
the document.  The whole text is read, and many windows at a time.

The network is trained in numpy by backpropagation through time.  The sample has
about ``SAMPLE`` documents of each language, or all where there are fewer, and
``PLACES`` windows from anywhere in each, so it is bounded in documents and in bytes.

Defined results for odd rows: a null text or one without a letter is ``und`` with
score 0; equal texts get equal results; without labelled texts every text is
``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table

UNKNOWN = "und"
WINDOW = 64
SAMPLE, PLACES = 1000, 4
UNITS = 8
#: windows that are read side by side
TOGETHER = 2048
BATCH, ROUNDS, SPEED = 256, 250, 0.03


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place; its argument is small enough for ``exp``."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _shares(logits: np.ndarray) -> np.ndarray:
    """Probabilities from logits, in place."""
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits /= (logits @ np.ones(logits.shape[-1], logits.dtype))[..., None]
    return logits


@dataclass
class LanguageModel:
    """Weights of both directions, forwards first: for each byte, between states, and from states to languages."""

    languages: list[str]
    letters: np.ndarray  # 2 x 256 x 3 units: update gate, reset gate, new state
    moves: np.ndarray  # 2 x units x 3 units
    labels: np.ndarray  # 2 x units x languages
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], units: int = UNITS, seed: int = 7) -> LanguageModel:
        draw = np.random.default_rng(seed)
        sizes = ((2, 256, 3 * units), (2, units, 3 * units), (2, units, len(languages)))
        return cls(languages, *[(draw.standard_normal(s) * 0.3).astype("f4") for s in sizes], np.zeros(len(languages), "f4"))

    def states(self, windows: np.ndarray, memory: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(place, state) after each byte of all ``windows``, first forwards, then backwards."""
        units = self.moves.shape[1]
        octets = np.ascontiguousarray(windows.T, np.intp)
        for letters, moves, places in zip(self.letters, self.moves, (range(len(octets)), reversed(range(len(octets)))), strict=True):
            to_gates, to_new = np.ascontiguousarray(letters[:, : 2 * units]), np.ascontiguousarray(letters[:, 2 * units :])
            between_gates, between_new = np.ascontiguousarray(moves[:, : 2 * units]), np.ascontiguousarray(moves[:, 2 * units :])
            state = np.zeros((len(windows), units), "f4")
            for t in places:
                gates = to_gates.take(octets[t], 0)
                gates += state @ between_gates
                _gate(gates)
                keep, reset = gates[:, :units], gates[:, units:]
                moved = state @ between_new
                new = to_new.take(octets[t], 0)
                new += reset * moved
                np.tanh(new, out=new)
                if memory is not None:
                    memory.append((t, state, moved, keep, reset, new))
                state = state - new
                state *= keep
                state += new
                yield t, state

    def probabilities(self, windows: np.ndarray, memory: list | None = None) -> np.ndarray:
        """Probability of each language at each byte, window length x windows x languages."""
        logits = np.tile(self.bias, (windows.shape[1], len(windows), 1))
        for number, (t, state) in enumerate(self.states(windows, memory)):
            logits[t] += state @ self.labels[number // windows.shape[1]]
        return _shares(logits)

    def slopes(self, windows: np.ndarray, filled: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """How the mean loss over all filled bytes changes with each weight, by backpropagation through time."""
        memory: list[tuple] = []
        wrong = self.probabilities(windows, memory)
        wrong[:, np.arange(len(truth)), truth] -= 1
        wrong *= (filled.T / max(filled.sum(), 1)).astype("f4")[..., None]
        length = windows.shape[1]
        d_letters, d_moves, d_labels = np.zeros_like(self.letters), np.zeros_like(self.moves), np.zeros_like(self.labels)
        for direction, steps in enumerate((memory[:length], memory[length:])):
            behind = np.zeros_like(steps[0][1])
            every = np.empty((length, len(windows), self.moves.shape[2]), "f4")
            for t, state, moved, keep, reset, new in reversed(steps):
                d_labels[direction] += (new + keep * (state - new)).T @ wrong[t]
                total = behind + wrong[t] @ self.labels[direction].T
                d_new = total * (1 - keep) * (1 - new * new)
                d_keep = total * (state - new) * keep * (1 - keep)
                d_reset = d_new * moved * reset * (1 - reset)
                gates = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                d_moves[direction] += state.T @ gates
                behind = total * keep + gates @ self.moves[direction].T
                every[t] = np.concatenate([d_keep, d_reset, d_new], 1)
            octets, flat = windows.T.ravel(), every.reshape(-1, every.shape[2])
            order = np.argsort(octets, kind="stable")
            seen, first = np.unique(octets[order], return_index=True)
            d_letters[direction][seen] = np.add.reduceat(flat[order], first)
        return [d_letters, d_moves, d_labels, wrong.sum((0, 1))]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        octets = [t.encode() if t and any(map(str.isalpha, t)) else b"" for t in texts]
        sums = np.zeros((len(texts), len(self.languages)))
        counts = [-(-len(o) // WINDOW) for o in octets]
        owner = np.repeat(np.arange(len(texts)), counts)
        windows, filled = cut_windows(octets)
        for first in range(0, len(owner), TOGETHER):
            some = slice(first, first + TOGETHER)
            found = np.einsum("tbl,bt->bl", self.probabilities(windows[some]), filled[some].astype("f4"), optimize=True)
            np.add.at(sums, owner[some], found)
        best = sums.argmax(1) if self.languages else np.zeros(len(texts), int)
        return [(self.languages[k], min(1.0, float(s[k]) / len(o))) if len(o) and self.languages else (UNKNOWN, 0.0) for k, s, o in zip(best, sums, octets, strict=True)]


def cut_windows(octets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, the last of each filled up with zeros, and 1 for every byte that is one."""
    joined = b"".join([o + bytes(-len(o) % WINDOW) for o in octets])
    windows = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW)
    filled = np.ones(windows.shape, np.uint8)
    ends = np.cumsum([-(-len(o) // WINDOW) for o in octets])
    for o, end in zip(octets, ends, strict=True):
        if len(o) % WINDOW:
            filled[end - 1, len(o) % WINDOW :] = 0
    return windows, filled


def fit_languages(texts: list[str], languages: list[str], rounds: int = ROUNDS, seed: int = 7) -> LanguageModel:
    """Train on pieces of text in known languages; each language weighs the same."""
    known = sorted(set(languages))
    model = LanguageModel.fresh(known, seed=seed)
    if len(known) < 2:
        return model
    windows, filled = cut_windows([t.encode()[:WINDOW] for t in texts])
    truth = np.array([known.index(language) for language in languages])
    of_each = [np.flatnonzero(truth == k) for k in range(len(known))]
    draw = np.random.default_rng(seed)
    weights = [model.letters, model.moves, model.labels, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        some = np.concatenate([draw.choice(rows, max(1, BATCH // len(known))) for rows in of_each])
        slopes = model.slopes(windows[some], filled[some], truth[some])
        length = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        speed = SPEED * (1 - step / (rounds + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, s, m, q in zip(weights, slopes, mean, square, strict=True):
            s = s / max(1.0, length)
            m += 0.1 * (s - m)
            q += 0.001 * (s * s - q)
            w -= (speed * m / (np.sqrt(q) + 1e-8)).astype("f4")
    return model


def fit_on_documents(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on about ``sample`` documents of each language of ``documents`` (doc_id, text, lang)."""
    labelled = documents.filter(F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    share = F.broadcast(labelled.groupBy("lang").count())  # one row for each language
    chance = F.xxhash64("doc_id", "text")
    starts = [F.pmod(F.xxhash64(chance, F.lit(k)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1 for k in range(PLACES)]
    pieces = F.array(*[F.substring("text", start, F.lit(WINDOW)) for start in starts])
    rows = labelled.join(share, "lang").filter(F.pmod(chance, F.col("count")) < sample).select("lang", F.explode(pieces).alias("piece")).collect()
    rows.sort()
    return fit_languages([r["piece"] for r in rows], [r["lang"] for r in rows])


def with_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts`` without their text, with ``lang_pred`` and ``score``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    others = [c for c in texts.columns if c not in ("text", "lang_pred", "score")]
    schema = texts.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                found = shared.value.predict(some.column("text").to_pylist())
                columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*[some.column(c) for c in others], *columns], [*others, "lang_pred", "score"])

    return texts.mapInArrow(tell, schema)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(1)) == 0


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the labels of one fifth of them are never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_on_documents(documents.filter(~_held_out()))
    return with_language(documents.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
