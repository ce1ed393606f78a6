"""Format conversations with any chat template and find out where each turn went.

The template is a black box: a function from (role, text) turns to one string.
Successive prefixes of a conversation are rendered and compared.  If an output
continues the one before, the new part is the new turn's span; rendering the
same prefix with a probe in place of its last text tells where the text lies in
it.  If it does not continue, the template has rewritten history.  What was
rendered so far then becomes a finished sample, and the new output starts the
next one, in which only the new turn is located.  So every assistant text is
under the loss mask of exactly one sample.

Prefixes always start at the first turn, so every turn is rendered with its whole
history.  The time for a conversation thus grows with the square of its length.

Defined results for odd rows: a null role or text is an empty one; turns are in
order of their number, nulls first, ties by role and text, and repeated rows are
repeated turns; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import runs

PROBE = "\ue000"  # a private-use character
LEARNED = "assistant"
SAMPLES = "number int, formatted string, rewritten boolean, turns array<struct<role:string,start:int,end:int>>"

#: the template's own control strings; in a text they get a backslash after their first character
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|TURN\b))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|TURN\b))")

Template = Callable[[list[tuple[str, str]]], str]


def _escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


#: each prefix of a conversation holds the texts of the one before; long texts would fill the memory
_remembered = lru_cache(maxsize=4096)(_escaped)


def escaped(text: str) -> str:
    return _remembered(text) if len(text) <= 4096 else _escaped(text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """User turns between [INST] marks, assistant turns up to </s>, other roles by name."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escaped(text)} [/INST]")
        elif role == "assistant":
            parts.append(f" {escaped(text)}</s>")
        else:
            parts.append(f"[TURN {escaped(role)}] {escaped(text)} [/TURN]")
    return "".join(parts)


def located_turns(turns: list[tuple[str, str]], template: Template) -> Iterator[tuple[str, bool, list[tuple[str, int, int]]]]:
    """Samples (output, whether it rewrites history, located turns) of a conversation."""
    output, rewritten, found = template([]), False, []
    for n, (role, text) in enumerate(turns, 1):
        longer = template(turns[:n])
        common = len(output)
        if not longer.startswith(output):
            if found:
                yield output, rewritten, found
            rewritten, found = True, []
            common = next((i for i, (a, b) in enumerate(zip(output, longer, strict=False)) if a != b), min(len(output), len(longer)))
        probe = template([*turns[: n - 1], (role, PROBE)])
        start = probe.rindex(PROBE) if rewritten and not found else probe.index(PROBE, common)
        found.append((role, start, len(longer) - (len(probe) - start - 1)))
        output = longer
    if found:
        yield output, rewritten, found


def formatted_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """Samples of the conversations in ``turns`` (conv_id, turn, role, text)."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))]
        for run in runs(batches, "conv_id"):
            for number, (output, rewritten, found) in enumerate(located_turns([(r["role"], r["text"]) for r in run], template)):
                values = [run[0]["conv_id"], number, output, rewritten, [{"role": r, "start": a, "end": b} for r, a, b in found]]
                columns = [pa.array([v], k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "number", "formatted", "rewritten", "turns"])

    return ordered.mapInArrow(render, f"conv_id {id_type}, {SAMPLES}")


def conversation_digests(samples: DataFrame) -> DataFrame:
    """Length and checksums of each conversation, read back from its samples.

    A checksum needs the turns one after another; they pass by in order, and only
    the running sums are kept, however long a conversation is.
    """
    id_type = samples.schema["conv_id"].dataType.simpleString()
    ordered = samples.repartition("conv_id").sortWithinPartitions("conv_id", "number")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [conv, counts[0], sums[0].hexdigest(), counts[1], sums[1].hexdigest(), counts[2]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        conv, counts, sums = None, None, ()
        for (sample,) in runs(batches, "conv_id", most=1):
            if counts is None or sample["conv_id"] != conv:
                if counts is not None:
                    yield row()
                conv, counts, sums = sample["conv_id"], [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
            counts[2] += len(sample["formatted"])
            for turn in sample["turns"]:
                text = unescaped(sample["formatted"][turn["start"] : turn["end"]])
                counts[0] += 1
                sums[0].update(f"{turn['role']}\n{text}\n".encode("utf-8", "surrogatepass"))
                if turn["role"] == LEARNED:
                    counts[1] += len(text)
                    sums[1].update(text.encode("utf-8", "surrogatepass"))
        if counts is not None:
            yield row()

    return ordered.mapInArrow(digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
