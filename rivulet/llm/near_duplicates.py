"""Join near-duplicate documents on word shingles, with count vectors in R-trees.

Texts are sets of 5-word shingles; two are linked when their sets share at
least 80% of their union.  Shingles are hashed into groups, and the counts of
the groups place a document as a point.  Two sets share at most the sum of the
smaller counts, so an R-tree over the points leaves out every pair, and every
leaf of points, whose sum is too small for a link.  Pairs that stay are verified
on the sets themselves.

Work is spread in these steps, none of which lists all pairs of a group:

1. Documents with equal sets are one node.  A node carries the smallest
   ``KEYS`` hashes of its set.  Two linked sets have one of them in common but
   for a chance of ``0.2 ** KEYS``.
2. Keys of one node link nothing.  Keys of more than ``COMMON`` nodes, such as
   those of a passage that many documents quote, are used only by nodes that
   consist mostly of such keys.  Each node uses its first ``USED`` keys.
3. Nodes with a common key are joined by R-tree.  What stays connected by
   possible links is a cluster; nodes of a too common key are one cluster.
4. Clusters of more than ``LARGE`` nodes are split.  Two linked sets have one of
   the rarest fifth of their shingles, or the next, in common; only nodes with
   such a common shingle can be linked, and an R-tree joins them as before.
   Rarity comes from a table of fixed size, so other shingles stay in their task.
5. Each text goes once to its cluster, where R-tree and sets give the links.
   Clusters with very many shingles are dealt into blocks, and every two blocks
   meet in a task.

Sets are compared as 64-bit hashes.  Defined results for odd rows: a null text
or one without words is an empty set, linked with nothing; equal rows are
linked; rows with equal ids but other texts stay documents of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import runs
from rivulet.llm.components import connected_components
from rivulet.llm.tables import read_table, stored, unpacked

WORDS = 5
KEYS = 40
USED = 16
COMMON = 1000
LARGE = 500
LEAF = 32
BLOCK_SHINGLES = 4_000_000
PLACES, PARTS = 1 << 20, 64

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 4096, np.uint64) | np.uint64(1)
_WORD = _RANDOM.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; its whole word sequence if that is shorter."""
    octets = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = ~_SPACE[octets]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = octets[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    weight = _PLACE[place % 4096]
    # beyond 4096 bytes of one word the multipliers are mixed anew, so that places still count; those before stay as in any other text
    far = np.flatnonzero(place >= 4096)
    weight[far] = _mixed(weight[far] + (place[far] // 4096).astype(np.uint64))
    words = _mixed(np.add.reduceat(_BYTE[letters] * weight, first) + lengths.astype(np.uint64))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * _WORD[i]
    return np.unique(_mixed(total))


def group_counts(hashes: np.ndarray, groups: int | None = None) -> np.ndarray:
    """Number of hashes in each of ``groups``, a power of two and by default about an eighth of the hashes."""
    groups = groups or 1 << max(3, min(11, int(len(hashes) // 8).bit_length()))
    return np.minimum(np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups), 65535).astype("<u2")


def _folded(counts: np.ndarray, groups: int) -> np.ndarray:
    return counts if len(counts) == groups else counts.astype(np.int64).reshape(-1, groups).sum(0)


class CountTree:
    """R-tree of count vectors: leaves of near points under their greatest counts."""

    def __init__(self, sizes: np.ndarray, points: np.ndarray) -> None:
        self.sizes, self.points = sizes, points
        order = np.lexsort((points[:, 0], points[:, 1], sizes)) if len(sizes) > LEAF else np.arange(len(sizes))
        self.leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
        self.tops = np.array([points[leaf].max(0) for leaf in self.leaves])
        self.least = np.array([sizes[leaf].min() for leaf in self.leaves])

    def latest(self, i: int) -> np.ndarray:
        """The last points before point ``i``."""
        return np.arange(max(0, i - LEAF), i)

    def earlier(self, i: int) -> np.ndarray:
        """Points before the latest ones, from leaves that may hold a link of point ``i``."""
        if i <= LEAF:
            return np.empty(0, np.int64)
        open_ = np.flatnonzero(9 * np.minimum(self.tops, self.points[i]).sum(1) >= 4 * (self.least + self.sizes[i]))
        rows = np.concatenate([self.leaves[k] for k in open_]) if len(open_) else np.empty(0, np.int64)
        return rows[rows < i - LEAF]

    def near(self, i: int, rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` that may be linked with point ``i``, the likeliest first."""
        shared = np.minimum(self.points[rows], self.points[i]).sum(1)
        spare = 9 * shared - 4 * (self.sizes[rows] + self.sizes[i])
        return rows[spare >= 0][np.argsort(-spare[spare >= 0], kind="stable")]


def linked_groups(sizes: np.ndarray, counts: list[np.ndarray], verify: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """Label of each point; points connected by possible, or verified, links have one label."""
    label = np.arange(len(sizes))
    widths = np.array([len(c) for c in counts])
    for width in np.unique(widths):
        # sizes of linked sets differ by a quarter at most, so their widths by one step
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(rows) < 2:
            continue
        own = widths[rows] == width
        tree = CountTree(sizes[rows], np.array([_folded(counts[r], width) for r in rows], np.int64))
        for i in range(1, len(rows)):
            # in a large class, a link to one of the last points leaves nearly nothing to compare with
            for before in (tree.latest, tree.earlier):
                apart = before(i)
                apart = apart[(own[apart] | own[i]) & (label[rows[apart]] != label[rows[i]])]
                near = rows[tree.near(i, apart)]
                while len(near := near[label[near] != label[rows[i]]]):
                    if verify is None or verify(rows[i], near[0]):
                        label[label == label[near[0]]] = label[rows[i]]
                    near = near[1:]
    return label


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys, counts = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True))
            keys.append(found[:KEYS].view(np.int64))
            counts.append(group_counts(found).tobytes())
        columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "n_shingles", "set_id", "keys", "counts"])


def _stars(nodes: list[int], label: np.ndarray) -> list[tuple[int, int]]:
    """Every node with the least node of its label, where that is another one."""
    least: dict[int, int] = {}
    for node, group in zip(nodes, label.tolist(), strict=True):
        least[group] = min(node, least.get(group, node))
    return [(node, least[group]) for node, group in zip(nodes, label.tolist(), strict=True) if node != least[group]]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches, "key"):
        if len(run) > 1:
            counts = [np.frombuffer(r["counts"], "<u2") for r in run]
            pairs = _stars([r["set_id"] for r in run], linked_groups(np.array([r["n_shingles"] for r in run]), counts))
            if pairs:
                yield _edges(pairs)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches, "cluster", "low", "high"):
        sets = [shingles(r["text"]) for r in run]
        sizes = np.array([len(s) for s in sets])

        def linked(i: int, j: int, sets=sets, sizes=sizes) -> bool:
            small, large = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            return 9 * int((large[at] == small).sum()) >= 4 * int(sizes[i] + sizes[j])

        pairs = _stars([r["set_id"] for r in run], linked_groups(sizes, [group_counts(s) for s in sets], linked))
        if pairs:
            yield _edges(pairs)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(PLACES, "<u4")
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, _places(shingles(text.as_py())), 1)
    if counts.any():
        parts = [part.tobytes() for part in np.split(counts, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])


def _summed(table: pa.Table) -> pa.Table:
    total = np.zeros(PLACES // PARTS, "<u4")
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_py(), "<u4")
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall on each of ``PLACES`` places; a shingle is at most as frequent as its place."""
    parts = texts.select("text").mapInArrow(_text_counts, "part int, counts binary").groupBy("part").applyInArrow(_summed, "part int, counts binary")
    counts = np.zeros((PARTS, PLACES // PARTS), "<u4")
    for row in parts.collect():
        counts[row["part"]] = np.frombuffer(row["counts"], "<u4")
    return counts.reshape(-1)


def rarest(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fifth of a set, and one more, that is rarest by ``counts``, without those that no other set has.

    Two linked sets have one of these in common, as all sets are put in the same order.
    """
    frequency = counts[_places(hashes)]
    first = np.argsort(frequency, kind="stable")[: len(hashes) // 5 + 1]
    return hashes[first[frequency[first] > 1]]


def _with_spread(keyed: DataFrame) -> DataFrame:
    """``keyed`` (key, set_id) with the number ``n`` and the ``first`` of the nodes with the key; keys of one node go."""
    spread = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("first")).filter("n > 1")
    return keyed.join(spread, "key")


def _clusters(used: DataFrame, points: DataFrame) -> DataFrame:
    """(node, component) of nodes that possible links connect: those with a key of ``used`` in common, compared as ``points``."""
    near = used.filter(F.col("n") <= COMMON).join(points.select("set_id", "n_shingles", "counts"), "set_id")
    possible = near.select("key", "set_id", "n_shingles", "counts").repartition("key").sortWithinPartitions("key").mapInArrow(_possible, "a long, b long")
    return connected_components(possible.union(used.filter(F.col("n") > COMMON).select("set_id", "first")))


def split_clusters(texts: DataFrame) -> DataFrame:
    """(node, component) of the nodes in ``texts`` (set_id, n_shingles, text) that can be linked, by their rarest shingles."""
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))

    def rare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, points = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                keys.append(rarest(found, counts.value).view(np.int64))
                points.append(group_counts(found, 64).tobytes())
            columns = [batch.column("set_id"), batch.column("n_shingles"), pa.array(keys, pa.list_(pa.int64())), pa.array(points, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n_shingles", "keys", "counts"])

    sets = stored(texts.mapInArrow(rare_shingles, "set_id long, n_shingles long, keys array<long>, counts binary"), "large-clusters")
    used = _with_spread(sets.select("set_id", F.explode("keys").alias("key")))
    return _clusters(stored(used, "rare-shingles"), sets)


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def near_duplicate_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sketches (row, doc_id, n_shingles, set_id) of ``documents`` and the (node, component) of linked sets."""
    texts = documents.select(_row().alias("row"), "doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(_sketch, f"row long, doc_id {id_type}, n_shingles long, set_id long, keys array<long>, counts binary"), "shingle-sketches"
    )
    nodes = stored(sketches.filter("n_shingles > 0").drop("doc_id").dropDuplicates(["set_id"]), "shingle-sets")

    keyed = _with_spread(nodes.select("set_id", "n_shingles", F.explode("keys").alias("key")))
    shared = keyed.groupBy("set_id", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("key", "n", "first"))).alias("keys"))
    rare = F.filter("keys", lambda k: k["n"] <= COMMON)
    mostly_common = 2 * (F.size("keys") - F.size(rare)) > F.least("n_shingles", F.lit(KEYS))
    used = shared.select("set_id", F.explode(F.slice(F.when(mostly_common, F.col("keys")).otherwise(rare), 1, USED)).alias("k")).select("set_id", "k.*")
    clusters = stored(_clusters(stored(used, "shared-keys"), nodes), "clusters")

    large = clusters.groupBy("component").agg((F.count("*") > LARGE).alias("large"))
    members = clusters.join(large, "component").join(nodes.select(F.col("set_id").alias("node"), "row", "n_shingles"), "node")
    members = stored(members.select("row", F.col("node").alias("set_id"), "n_shingles", F.col("component").alias("cluster"), "large"), "cluster-members")
    # sorted on both sides at every size, as members grow with documents; equal rows have one key, and one of them is enough
    found = stored(texts.select("row", "text").hint("merge").join(members, "row").dropDuplicates(["set_id"]), "cluster-texts")

    split = split_clusters(found.filter("large").select("set_id", "n_shingles", "text"))
    parts = stored(
        members.filter("not large").select("set_id", "n_shingles", "cluster").union(
            members.join(split, F.col("set_id") == F.col("node")).filter("large").select("set_id", "n_shingles", "component")
        ),
        "cluster-parts",
    )
    blocks = parts.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    found = found.select("set_id", "text").join(parts.join(blocks, "cluster").select("set_id", "cluster", own.alias("own"), "blocks"), "set_id")
    met = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_id", "text")
    links = met.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high").mapInArrow(_verified, "a long, b long")
    return sketches.select("row", "doc_id", "n_shingles", "set_id"), connected_components(links)


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, keeper) of every document.

    ``component_id`` is the smallest id in reach of links, ``keeper`` the key of
    the one row that stands for the class.
    """
    sketches, components = near_duplicate_sets(documents)
    # an empty set is a class of its own for each row
    keyed = sketches.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.col("row")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    sets = keyed.groupBy("set_id", (F.col("n_shingles") > 0).alias("filled")).agg(first)
    classes = sets.join(components, (sets["set_id"] == components["node"]) & sets["filled"], "left").withColumn("class", F.coalesce("component", "set_id"))
    least = classes.groupBy("class", "filled").agg(F.min("first").alias("least"))
    known = classes.join(least, ["class", "filled"]).select("set_id", "filled", "least")
    return keyed.withColumn("filled", F.col("n_shingles") > 0).join(known, ["set_id", "filled"]).select(
        "row", "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("keeper")
    )


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with its own columns."""
    keepers = stored(duplicate_classes(documents).select(F.col("keeper").alias("_row")).distinct(), "kept-documents")
    rows = documents.select(F.struct("*").alias("_document"), _row().alias("_row"))
    return unpacked(rows.join(keepers, "_row").dropDuplicates(["_row"]))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and the class of near duplicates it belongs to."""
    return duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
