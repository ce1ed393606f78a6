"""Language identification: gradients, held-out accuracy and odd rows.  The texts are made up from letters that each language prefers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rivulet.llm import language_id

LETTERS = {"aa": "abcde", "bb": "defgh", "cc": "äbgöü"}


def text_in(language: str, seed: int, words: int) -> str:
    draw = random.Random(f"{language} {seed}")
    return " ".join("".join(draw.choices(LETTERS[language], k=draw.randint(2, 7))) for _ in range(words))


def test_slopes_equal_differences():
    model = language_id.LanguageModel.fresh(["a", "b", "c"], 5)
    names = ("letters", "moves", "labels", "bias")
    for name in names:
        setattr(model, name, getattr(model, name).astype("f8"))
    draw = np.random.default_rng(1)
    windows, filled, truth = draw.integers(0, 256, (4, 7)).astype("u1"), np.ones((4, 7)), np.array([0, 1, 2, 1])
    filled[1, 5:] = 0

    def loss() -> float:
        return -(np.log(model.probabilities(windows)[:, np.arange(4), truth]).T * filled).sum() / filled.sum()

    for name, slope in zip(names, model.slopes(windows, filled, truth), strict=True):
        weight, at = getattr(model, name), np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=1e-3)
        weight[at] += 1e-3


def test_languages_of_unseen_documents(spark):
    rows = [(i, text_in(language, i, 3 + i % 40), language, "x") for i in range(120) for language in LETTERS]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.fit_on_documents(documents.filter("doc_id < 80"))
    odd = [(900, None), (901, ""), (902, "12 34 ... ² \n"), (903, text_in("cc", 5, 30_000)), (904, text_in("cc", 5, 30_000)), (None, "abc")]
    texts = documents.filter("doc_id >= 80").select("doc_id", "text", "lang").unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    found = language_id.with_language(texts, model).collect()
    known = [r for r in found if r["lang"]]
    assert len(found) == 126 and sum(r["lang"] == r["lang_pred"] for r in known) >= 0.95 * len(known)
    rest = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found if not r["lang"]}
    assert rest[900] == rest[901] == rest[902] == ("und", 0.0) and rest[903] == rest[904] and rest[903][0] == "cc"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_without_labels_every_text_is_unknown(spark):
    documents = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    for some in (documents, documents.limit(0)):
        model = language_id.fit_on_documents(some)
        assert [(r["lang_pred"], r["score"]) for r in language_id.with_language(some.select("doc_id", "text"), model).collect()] == [("und", 0.0)] * some.count()
