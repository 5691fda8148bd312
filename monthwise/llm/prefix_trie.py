"""The trie of conversations' openings, with totals of every subtree.

Conversations that begin alike share nodes. Depths are cut in half again and
again, down to single turns: at each cut, the prefixes that end there get a
name, and what is below becomes a forest of its own under that name. The names
that a node hangs from are then those of its parent's depth with low bits
cleared one after another: at most one for each halving.

Names are 128-bit fingerprints of the prefix, so every conversation finds its
own, and all parts of the trie are built at once. Totals are grafted upward in
the same halves: a node gets what stands in the half below it directly, and the
finished totals of the nodes where that half ends. A trie of depth d so takes
about log2(d) rounds, and each node's total is written once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import written
from monthwise.llm.source_mix import word_count
from monthwise.llm.words import mix

_NAME = "struct<a: long, b: long>"
_PATHS = f"conv_id long, depth int, name {_NAME}, above array<{_NAME}>, words long, ends boolean"
_NO_ID = -(1 << 63) + 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _cuts(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each depth above 0, the cuts that it hangs from: ``depth - 1`` with low bits cleared, and their number."""
    found, at = [depth - 1], depth - 1
    while at.any():
        at = at & (at - 1)
        found.append(np.where(found[-1] > 0, at, -1))
        at = np.maximum(at, 0)
    table = np.stack(found, axis=1)
    return table[table >= 0], (table >= 0).sum(axis=1)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn's prefix. Turns come by conversation, in order."""
    conversation, reached = None, 0
    named = {0: (0, 0)}  # of the open conversation: names of its depth and of the cuts above
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        change = np.append(True, ids[1:] != ids[:-1])
        start = np.flatnonzero(change)[np.cumsum(change) - 1]
        goes_on = conversation == ids[0]
        if not goes_on:
            reached, named = 0, {0: (0, 0)}
        if held:
            yield _ended(held, not goes_on)
        opened = start == 0
        depth = np.arange(len(ids)) - start + 1 + np.where(opened, reached, 0)
        names = []
        for key in range(2):
            # A turn counts by where it stands; a prefix is the sum of its turns.
            turn = mix(batch[f"h{key + 1}"].to_numpy().view(np.uint64) ^ mix(depth.astype(np.uint64) * _STEP))
            total = np.cumsum(turn)
            before = np.uint64(named[reached][key] % (1 << 64))
            names.append((total - total[start] + turn[start] + np.where(opened, before, np.uint64(0))).view(np.int64))
        cuts, counts = _cuts(depth)
        row = np.repeat(np.arange(len(ids)), counts)
        at = row - (np.repeat(depth, counts) - cuts)
        inside = (cuts > 0) & (at >= start[row])
        above = []
        for key in range(2):
            values = names[key][np.where(inside, at, 0)]
            values[~inside] = [named[c][key] if o else 0 for c, o in zip(cuts[~inside].tolist(), opened[row[~inside]].tolist())]
            above.append(pa.array(values))
        columns = {
            "conv_id": batch["conv_id"],
            "depth": pa.array(depth.astype(np.int32)),
            "name": pa.StructArray.from_arrays([pa.array(n) for n in names], ["a", "b"]),
            "above": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.StructArray.from_arrays(above, ["a", "b"])),
            "words": batch["words"],
            "ends": pa.array(np.append(change[1:], False)),
        }
        done = pa.RecordBatch.from_pydict(columns)
        # What the open conversation's next turns may hang from.
        conversation, reached = ids[-1], int(depth[-1])
        last = done.slice(len(ids) - 1)
        own = cuts[len(cuts) - counts[-1] :].tolist()
        named = {c: (x["a"], x["b"]) for c, x in zip(own, last["above"][0].as_py())} | {reached: tuple(last["name"][0].as_py().values())}
        yield done.slice(0, len(ids) - 1)
        held = last
    if held:
        yield _ended(held, True)


def _ended(row: pa.RecordBatch, ends: bool) -> pa.RecordBatch:
    return row.set_column(row.schema.get_field_index("ends"), "ends", pa.array([ends]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations' turns.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are taken by ``turn``, nulls first, and those of
    one number in the order of a fingerprint. A null role or text counts as
    empty. Turns without a conversation form one. ``conversations`` may name, in
    ``conv_id``, further ones without turns. Without any conversation there are no nodes.

    Returns the nodes and where conversations end. A node is a sequence of
    turns that conversations begin with; the root is the empty one. It has
    ``conv_id`` (the smallest of these conversations) and ``depth``, which
    together identify it, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of its subtree, itself included) and
    ``saved_tokens`` (words that needn't be read again where turns are shared:
    over its subtree, the words of each node's last turn times its conversations
    but one). The second result has ``conv_id``, ``depth`` and ``member``, a
    conversation that ends at that node.
    """
    rows = turns.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    keys = rows.select("conv_id", "turn", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2"), word_count(F.col("text")).alias("words"))
    ordered = keys.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "h1", "h2").drop("turn")
    paths = written(ordered.mapInArrow(_paths, _PATHS), "paths")

    # All conversations begin at the root.
    everyone = paths.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id")).distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.union(silent.select("conv_id", F.lit(True)))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    top = everyone.select("conv_id", F.lit(0).alias("depth"), root.alias("name"), F.array().cast(f"array<{_NAME}>").alias("above"), F.lit(0).cast("long").alias("words"), "ends")
    members = paths.unionByName(top)
    nodes = members.groupBy("name", "depth", "above").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("_ends"), F.max("words").alias("_words")
    )
    own = {"leaves": (F.col("n_convs") == F.col("_ends")).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("_words")}
    nodes = written(nodes.select("name", "depth", "above", "conv_id", "n_convs", *(x.alias(name) for name, x in own.items())), "nodes")

    # A node at depth d is where halves of up to d's lowest set bit end; cuts further up get its own part only.
    span = F.col("depth").bitwiseAND(-F.col("depth"))
    hangs = nodes.select("depth", "conv_id", "leaves", "saved", F.posexplode("above").alias("_at", "name"))
    direct = F.call_function("shiftleft", F.lit(1), F.col("_at")) >= span
    below = hangs.groupBy("name").agg(F.count_if(F.col("_at") == 0).alias("n_children"), *(F.sum(F.when(direct, F.col(c))).alias(f"_{c}") for c in own))
    parents = nodes.select(F.col("name").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(below, "name", "left").join(parents, F.get("above", F.lit(0)) == F.col("_parent"), "left").drop("_parent")
    sums = {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in own}
    placed = written(placed.withColumns(sums | {"n_children": F.coalesce("n_children", F.lit(0))}).drop("_leaves", "_saved"), "placed")

    deepest = placed.agg(F.max("depth")).first()[0] or 0
    level = max(0, deepest.bit_length() - 1)
    # The root and the deepest cut have all they need; each round finishes the cuts of half that span.
    finished = [placed.where((F.col("depth") == 0) | (span == 1 << level))]
    for i in reversed(range(level)):
        grafts = reduce(DataFrame.unionByName, finished).where("depth > 0").select(F.get("above", F.lit(i)).alias("name"), *own)
        grafts = grafts.groupBy("name").agg(*(F.sum(c).alias(f"_{c}") for c in own))
        finished.append(written(placed.where(span == 1 << i).join(grafts, "name", "left").withColumns(sums).drop("_leaves", "_saved"), "grafted"))
    trie = reduce(DataFrame.unionByName, finished)

    ends = members.where("ends").select("name", F.col("conv_id").alias("member")).join(nodes.select("name", "conv_id", "depth"), "name")
    number = {c: F.nullif(c, F.lit(_NO_ID)) for c in ("conv_id", "parent_conv_id", "member")}
    columns = ("depth", number["parent_conv_id"].alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return trie.select(number["conv_id"].alias("conv_id"), *columns), ends.select(number["conv_id"].alias("conv_id"), "depth", number["member"].alias("member"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's list of members, which come in order."""
    open_node, digest = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("conv_id", "depth")])
        first = np.flatnonzero(np.append(True, (nodes[:, 1:] != nodes[:, :-1]).any(axis=0)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, batch.num_rows).astype(np.int32)), batch["member"].cast(pa.string()))
        done = []
        for node, text in zip(nodes[:, first].T.tolist(), pc.binary_join(lists, ",").to_pylist()):
            if node == open_node:
                digest.update(f",{text}".encode())
                continue
            if digest:
                done.append((*open_node, digest.hexdigest()))
            open_node, digest = node, hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv_id", "depth", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*open_node, digest.hexdigest())], names=["conv_id", "depth", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with ``ends_sha256``: a digest of the sorted,
    comma-joined conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    key = (F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id"), F.col("depth").cast("long").alias("depth"))
    listed = ends.where("member is not null").select(*key, "member")
    listed = listed.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    digests = listed.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    found = nodes.select(*key, *nodes.columns[2:]).join(digests, ["conv_id", "depth"], "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    return found.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))
