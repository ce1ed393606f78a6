"""Token alignment against a brute-force version.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm import alignment

TEXTS = [
    "An unbelievably long-winded tokenizer, isn't it?", "An unbelievably long-winded tokenizer, isn't it?", None, "", " ", "a  b\n\n\n c\t\td ", "naïve 水 🙂🙂 x",
    "▁ marks a space", "<s> [INST] <|endoftext|> </s>", "the the the cat", "x" * 3000, "\x00\x1c\x85 odd\r\n",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def brute_force(folder, rows):
    """Figures of each text, by comparing every two ends."""
    a_tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligner = alignment.TokenAligner(*alignment.read_tokenizers(folder))
    a_bytes = aligner.byte_level.decode_single_token_bytes
    found = []
    for doc, text in rows:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        whole = f" {text}".encode()
        if b"".join(a_bytes(i) for i in a) != whole or b"".join(aligner.b_bytes[i] for i in b) != whole:
            a, b = [], []
        a_ends = [sum(len(a_bytes(i)) for i in a[: k + 1]) for k in range(len(a))]
        b_ends = [sum(len(aligner.b_bytes[i]) for i in b[: k + 1]) for k in range(len(b))]
        links = [(i, j) for i, e in zip(a, a_ends, strict=True) for j, f in zip(b, b_ends, strict=True) if e == f]
        meet = [e for e in a_ends if e in b_ends]
        groups = [
            ",".join(str(i) for i, e in zip(a, a_ends, strict=True) if low < e <= high) + "|" + ",".join(str(j) for j, f in zip(b, b_ends, strict=True) if low < f <= high)
            for low, high in zip([0, *meet], meet, strict=False)
        ]
        found.append((doc, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    count = Counter(link for row in found for link in row[4])
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return sorted((doc, n_a, n_b, n, len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links), digest) for doc, n_a, n_b, n, links, digest in found)


@pytest.mark.parametrize("block", [10, alignment.BLOCK])
def test_figures_equal_brute_force(spark, folder, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    rows = [*enumerate(TEXTS), (3, "the the cat")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, block string")
    figures = alignment.alignment_figures(documents.repartition(3), alignment.read_tokenizers(folder))
    assert sorted(map(tuple, figures.collect())) == brute_force(folder, rows)
    assert alignment.alignment_figures(documents.limit(0), alignment.read_tokenizers(folder)).count() == 0


def test_groups_cover_the_same_bytes(spark, folder):
    tokenizers = alignment.read_tokenizers(folder)
    aligner = alignment.TokenAligner(*tokenizers)
    a_bytes = aligner.byte_level.decode_single_token_bytes
    rows = alignment.aligned_groups(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), tokenizers).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        parts = [(b"".join(a_bytes(i) for i in g["a"]), b"".join(aligner.b_bytes[i] for i in g["b"])) for g in row["groups"]]
        assert all(a == b for a, b in parts)
        assert not parts or b"".join(a for a, _ in parts) == f" {TEXTS[row['doc_id']]}".encode()
