"""Near-duplicate detection by a chosen-path set similarity join.

A text is the set of its shingles (runs of consecutive words).  Several independent
trees branch all texts by minwise tokens, hashes that two sets share with a
probability equal to their Jaccard similarity.  Texts that follow the same path
meet in a node.  Small nodes are compared exhaustively on the full sets; larger
ones branch again.  A node full of similar texts does not get smaller by branching;
there, the texts most similar to the others are compared with every member, which
is how the copies of one original find each other.

What branching may have separated in nodes that were too large is found by a second
join.  Two similar sets always share one of their rarest shingles, so texts from such
nodes are also compared with those that share one, unless they are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelrank.context import job_dir, shared_dir
from reelrank.functions.joins import broadcast_if_small
from reelrank.llm.arrays import LOWER, byte_column, mix, run_hashes, slices, span_hashes, split_words, stretch_hashes
from reelrank.llm.components import connected_components
from reelrank.llm.repeats import with_owner
from reelrank.sources.layers import materialize

SHINGLE = 5
# Bytes of text whose shingles are formed together.
SLICE = 1 << 19
MISSED = 1e-4
LEVELS = (2, 4, 8)
NODE_LIMIT = 1000
# A node of longer texts than this, in shingles and on average, counts as one of more texts.
LONG_TEXT = 4000
HUBS = 16
# Size of the hashed table that orders shingles by frequency, and how many of its places a task reports.
PLACE_BITS = 20
REPORTED_PLACES = 10_000
SKETCH = "owner bigint, doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, paths array<array<bigint>>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every row, sorted; a shorter text is one shingle, one without words has none."""
    for a, b in slices(offsets, SLICE):
        part = LOWER[data[offsets[a] : offsets[b]]]
        starts, ends, rows = split_words(part, offsets[a : b + 1] - offsets[a])
        words = span_hashes(part, starts, ends)
        shingles = run_hashes(words, SHINGLE)
        for first, last in zip(rows[:-1], rows[1:]):
            if last - first >= SHINGLE:
                yield np.unique(shingles[first : last - SHINGLE + 1])
            elif last > first:
                yield stretch_hashes(words[first:last], np.array([0]), np.array([last - first])) + np.uint64(last - first)
            else:
                yield np.zeros(0, np.uint64)


def trees_for(percent: int) -> int:
    """How many trees it takes so that all of them separate a pair at the threshold with a probability below MISSED."""
    return ceil(log(MISSED) / log(1 - (percent / 100) ** LEVELS[0])) if percent < 100 else 1


def _sketch(trees: int):
    """Size and identity of each set, and its paths: for each tree, one key for each level."""
    multipliers = np.random.default_rng(11).integers(1, 1 << 63, trees * LEVELS[-1], dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, paths = [], [], [], []
            for shingles in shingle_sets(*byte_column(batch.column("text"))):
                sizes.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64).view(np.int64))
                second.append(mix(shingles).sum(dtype=np.uint64).view(np.int64))
                if len(shingles):
                    least = np.concatenate([(shingles * m).min(keepdims=True) for m in multipliers]).reshape(trees, -1)
                    keys = [run_hashes(least[:, :level].ravel(), level)[::level] + np.arange(trees, dtype=np.uint64) for level in LEVELS]
                    paths.append(np.stack(keys, axis=1).view(np.int64).tolist())
                else:
                    paths.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("owner"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(paths, pa.list_(pa.list_(pa.int64())))], names=[c.split()[0] for c in SKETCH.split(", ")])

    return run


def _sets_for_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, nodes = batch.column("owner").to_pylist(), batch.column("nodes").to_pylist()
        for owner, places, shingles in zip(owners, nodes, shingle_sets(*byte_column(batch.column("text")))):
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array([owner] * len(places), pa.int64()),
                                              pa.array([shingles.tobytes()] * len(places), pa.binary())], names=["node", "owner", "shingles"])


def similar_groups(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Compare all sets with each other; pairs (member, root) for the groups that their links form.

    The root of a group is its member with most links.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[columns]
    rows, columns = rows[keep], number[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        block = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), dtype=np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    degree, pairs = linked.sum(axis=1), []
    free = degree > 0
    for root in np.argsort(-degree, kind="stable"):
        if not free[root]:
            continue
        group = np.zeros(len(sets), dtype=bool)
        edge = np.array([root])
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~group)
        free &= ~group
        pairs += [(int(i), int(root)) for i in np.flatnonzero(group) if i != root]
    return pairs


def _common_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of a hashed table of shingles that the texts of a task hit most often, with their counts."""
    counts = np.zeros(1 << PLACE_BITS, dtype=np.int64)
    for batch in batches:
        for shingles in shingle_sets(*byte_column(batch.column("text"))):
            counts[_places(shingles)] += 1
    used = np.flatnonzero(counts > 1)
    used = used[np.argsort(-counts[used], kind="stable")[:REPORTED_PLACES]]
    yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _rare_shingles(counts: np.ndarray, percent: int):
    """The first shingles of each text, rarest first: as many as it takes to share one with every similar text.

    A shorter text needs only the ``early`` ones of them to share one with any longer similar text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, early, found = [], [], []
            for owner, shingles in zip(batch.column("owner").to_numpy(), shingle_sets(*byte_column(batch.column("text")))):
                size = len(shingles)
                reach = size - (percent * size + 99) // 100 + 1
                first = np.lexsort((shingles, counts[_places(shingles)]))[:reach]
                found.append(shingles[first])
                owners.append(np.full(len(first), owner))
                early.append(np.arange(len(first)) < size - (2 * percent * size + 99 + percent) // (100 + percent) + 1)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(found).view(np.int64)),
                                                  pa.array(np.concatenate(early))], names=["owner", "shingle", "early"])

    return run


def _compare_nodes(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, members = None, {}

        def finish() -> pa.RecordBatch:
            owners = list(members)
            pairs = similar_groups(list(members.values()), percent) if len(owners) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([owners[i] for i, _ in pairs], pa.int64()), pa.array([owners[j] for _, j in pairs], pa.int64())], names=["a", "b"])

        for batch in batches:
            for place, owner, shingles in zip(batch.column("node").to_pylist(), batch.column("owner").to_pylist(), batch.column("shingles")):
                if place != node:
                    yield finish()
                    node, members = place, {}
                members[owner] = np.frombuffer(shingles.as_py(), dtype=np.uint64)
        yield finish()

    return run


def _written(rows: DataFrame) -> DataFrame:
    """A table of ids as a scan that goes to the texts, instead of these to it, where it is small enough."""
    return broadcast_if_small(materialize(rows, job_dir(rows.sparkSession, "near"), "rows"))


def _compare(texts: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found by comparing, in each node, the full sets of all its members; places: owner, node."""
    nodes = _written(places.groupBy("owner").agg(F.collect_set("node").alias("nodes")))
    return (texts.join(nodes, "owner").select("owner", "text", "nodes").mapInArrow(_sets_for_nodes, "node bigint, owner bigint, shingles binary")
            .repartition("node").sortWithinPartitions("node").mapInArrow(_compare_nodes(percent), "a bigint, b bigint"))


def choose_nodes(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each set is compared: (owner, node) of nodes within the limit, and the members of larger first-level nodes."""
    rows = classes.select("owner", "n_shingles", F.explode("paths").alias("path"))
    chosen, crowded = None, None
    for level in range(len(LEVELS)):
        rows = rows.withColumn("node", F.col("path")[level])
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("texts"), F.ceil(F.sum("n_shingles") / LONG_TEXT).alias("long_texts"),
                                         F.sum(F.xxhash64("owner").cast("decimal(38,0)")).alias("members"))
        sizes = sizes.where("texts > 1").select("node", "members", F.greatest("texts", "long_texts").alias("n"))
        rows = rows.drop("n", "members").join(sizes, "node").checkpoint()
        small = rows.where(F.col("n") <= NODE_LIMIT)
        # Trees often bring the same texts together: one node for each set of members is enough.
        distinct = small.groupBy("members", "n").agg(F.min("node").alias("node"))
        small = small.join(distinct.select("node"), "node", "left_semi").select("owner", "node")
        rows = rows.where(F.col("n") > NODE_LIMIT)
        if level == 0:
            crowded = rows.select("owner", "node", "n")
        chosen = small if chosen is None else chosen.unionByName(small)
        if rows.isEmpty():
            return chosen, crowded
    # Still too many after all levels: first links come from random parts of the node.
    part = F.xxhash64("node", F.pmod(F.xxhash64("owner"), F.ceil(F.col("n") / NODE_LIMIT)))
    return chosen.unionByName(rows.select("owner", part.alias("node"))), crowded


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100 of their shingle sets.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (whether that is its own).  Letters A-Z count as lower case.  A text
    with fewer than five words is one shingle; null texts and texts without words are linked with nothing.
    Links are confirmed on the full sets.  A pair at the threshold is missed by all trees with a probability below 1 in 10,000.
    """
    shared_dir(docs.sparkSession)
    texts = with_owner(docs)
    sketches = texts.mapInArrow(_sketch(trees_for(percent)), SKETCH)
    identity = ["set_a", "set_b", "n_shingles"]
    sketches = sketches.checkpoint()
    first = sketches.where("n_shingles > 0").groupBy(*identity).agg(F.min(F.struct("doc_id", "owner")).alias("first"))
    classes = first.select(*identity, F.col("first.doc_id").alias("least_id"), F.col("first.owner").alias("owner")).checkpoint()
    paths = sketches.join(classes.select("owner"), "owner", "left_semi").select("owner", "n_shingles", "paths").dropDuplicates(["owner"])
    places, crowded = choose_nodes(paths)
    links = _compare(texts, places, percent).checkpoint()
    if not crowded.isEmpty():
        links = links.unionByName(_compare(texts, _hub_places(links, crowded), percent)).checkpoint()
        links = links.unionByName(_compare(texts, _rare_places(texts, links, crowded, percent), percent)).checkpoint()
    roots = connected_components(links)
    labelled = classes.join(roots, classes["owner"] == roots["vertex"], "left").withColumn("root", F.coalesce("root", "owner"))
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labelled = labelled.join(least, "root").select(*identity, "component_id")
    return (sketches.select("doc_id", *identity).join(labelled, identity, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _hub_places(links: DataFrame, crowded: DataFrame) -> DataFrame:
    """Parts of crowded nodes, each joined by the node's hubs: the texts that most others were linked to."""
    degrees = links.groupBy(F.col("b").alias("owner")).agg(F.count(F.lit(1)).alias("degree"))
    best = W.partitionBy("node").orderBy(F.desc("degree"), "owner")
    hubs = crowded.join(degrees, "owner").withColumn("place", F.row_number().over(best)).where(F.col("place") <= HUBS)
    parts = F.ceil(2 * F.col("n") / NODE_LIMIT)
    own = crowded.select("owner", F.xxhash64("node", F.pmod(F.xxhash64("owner"), parts), F.lit("hubs")).alias("node"))
    every = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    return own.unionByName(every.select("owner", F.xxhash64("node", "part", F.lit("hubs")).alias("node")))


def _rare_places(texts: DataFrame, links: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Nodes in which all similar texts of crowded nodes meet that are not yet in one group.

    Of two similar sets with all shingles in one order, the first shingle they share is among the first
    size - percent * size + 1 of each, and among even fewer of the smaller one.  A text is ``early`` at the latter.  Early
    texts meet all others with the shingle, in parts where these are many; members of its largest group do not meet each other.
    Any order will do; one that puts the commonest shingles last keeps the meetings small.
    """
    held = texts.join(_written(crowded.select("owner").distinct()), "owner").select("owner", "text")
    counts = np.zeros(1 << PLACE_BITS, dtype=np.int64)
    for row in held.select("text").mapInArrow(_common_places, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["place"]] = row["n"]
    first = held.mapInArrow(_rare_shingles(counts, percent), "owner bigint, shingle bigint, early boolean")
    often = first.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    roots = connected_components(links).withColumnRenamed("vertex", "owner")
    members = (first.join(often, "shingle").join(_written(roots), "owner", "left")
               .select("owner", "shingle", "early", F.coalesce("root", "owner").alias("root")).checkpoint())

    code = F.xxhash64("owner").cast("decimal(38,0)")
    groups = members.groupBy("shingle", "root").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("early").alias("n_early"), F.sum(code).alias("who"), F.sum(F.when(F.col("early"), code)).alias("who_early"))
    groups = groups.groupBy("shingle").agg(
        F.max(F.struct("n", "n_early", "root")).alias("main"), F.count(F.lit(1)).alias("roots"), F.sum("n").alias("n"),
        F.sum("n_early").alias("n_early"), F.sum("who").alias("who"), F.sum("who_early").alias("who_early")).where("roots > 1 and n_early > 0")
    # Many shingles bring the same texts together: one of them is enough.
    groups = groups.groupBy("who", "who_early").agg(F.min(F.struct("shingle", "main", "n", "n_early")).alias("group")).select("group.*")

    members = members.join(groups, "shingle").withColumn("in_main", F.col("root") == F.col("main.root"))
    parts = lambda count: F.ceil(2 * count / NODE_LIMIT)
    all_parts = {True: parts(F.col("main.n")), False: parts(F.col("n") - F.col("main.n"))}
    early_parts = {True: parts(F.col("main.n_early")), False: parts(F.col("n_early") - F.col("main.n_early"))}
    none = F.array().cast("array<bigint>")

    def each(condition, count, node):
        return F.when(condition & (count > 0), F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1), node)).otherwise(none)

    nodes = []
    for a, b in ((False, False), (False, True), (True, False)):
        node = lambda one, other: F.xxhash64("shingle", F.lit(a), one, F.lit(b), other)
        part = lambda count: F.pmod(F.xxhash64("owner"), count)
        nodes.append(each(F.col("early") & (F.col("in_main") == a), all_parts[b], lambda p: node(part(early_parts[a]), p)))
        nodes.append(each(F.col("in_main") == b, early_parts[a], lambda p: node(p, part(all_parts[b]))))
    split = F.when(F.col("n") > NODE_LIMIT, F.concat(*nodes)).otherwise(F.array(F.xxhash64("shingle")))
    return members.select("owner", F.explode(split).alias("node"))
