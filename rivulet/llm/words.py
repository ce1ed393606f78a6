"""Work on the distinct words of many texts at once.

Tokenizers never join a space with what stands before it, unless that is white
space too.  Texts can be cut at these spaces, each distinct word be worked on
once, and the results of a text's words be joined in turn, all by Arrow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: bytes of text that are worked on together, if not a single text has more
TOGETHER = 16_000_000
#: words that a Python worker remembers, and how many of them, the first and so mostly common ones, stay when there are more
REMEMBERED, COMMON = 600_000, 200_000
#: a space that texts are cut at
CUT = re.compile(r"(?<=\S) ")


class Words(NamedTuple):
    """The words of some texts, cut at single spaces, which they have lost."""

    order: list[int]  # places of the texts, in the order in which their words follow
    starts: np.ndarray  # where the words of each text start, and where the last ones end
    places: np.ndarray  # of every word among the distinct ones
    distinct: pa.Array

    def joined(self, values: list[bytes], kind: str) -> list[np.ndarray]:
        """For each text in ``order``, the ``values`` of its words in one array of a numpy ``kind``."""
        taken = pa.array(values, pa.large_binary()).take(pa.array(self.places))
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1)[self.starts] // np.dtype(kind).itemsize
        return np.split(np.frombuffer(taken.buffers()[2] or b"", kind, ends[-1]), ends[1:-1])


def cut_words(texts: pa.Array) -> Words:
    """Words of ``texts``, at least one; null is an empty text."""
    texts = pc.fill_null(texts, "")
    # Arrow cuts at every space, which is right unless one follows white space or starts the text
    spaced = pc.match_substring_regex(texts, r"(^|[^!-~\p{L}\p{N}\p{P}\p{S}]) ")
    some = pa.array(map(CUT.split, texts.filter(spaced).to_pylist()), pa.list_(pa.string()))
    cut = pa.concat_arrays([pc.split_pattern(texts.filter(pc.invert(spaced)), " "), some])
    words = cut.flatten().dictionary_encode()
    order = np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable").tolist()
    return Words(order, cut.offsets.to_numpy(), words.indices.to_numpy(), words.dictionary)


def lots(batches: Iterator[pa.RecordBatch], together: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``together`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // together, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=False):
            yield batch.slice(start, stop - start)


def shrink(known: dict, share: float = 1) -> None:
    """Forget the latest entries if there are too many; ``share`` is smaller where they take more memory."""
    for word in list(islice(known, int(COMMON * share), None)) if len(known) > REMEMBERED * share else ():
        del known[word]
