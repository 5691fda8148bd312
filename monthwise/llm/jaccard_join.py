"""Near-duplicate documents by an exact Jaccard join on word shingles.

A grouped prefix join. Shingles are ordered by how many documents hold them,
the rarest first. Two documents that are similar enough then share a shingle
among the first few of each (their prefixes), and a document whose prefix
holds only shingles of its own has no partner: nine in ten documents usually
end there.

The rest collapse twice: equal shingle sets into one set, and sets with the
same size and prefix into one group. Groups that share a prefix shingle are
filtered by size, expanded to their members, and every remaining pair is
verified on the whole sets.

Copies are never paired with each other. Members of a group and holders of a
prefix shingle are first compared with one hub each, which links nearly all
near copies in linear work; after that only pairs that are still in different
components need a look.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import components, written
from monthwise.llm.shared_windows import ANSWER, SIZE, by_piece, layout, shared_windows, sorted_by_piece, unpack

#: About so many sets are compared with one another in one piece.
BLOCK_SETS = 1024
_SETS = "doc_id long, n_shingles long, shingles array<long>, prefix array<long>, set_id binary, group_id binary"


def _sets(percent: int) -> Callable:
    """Gather each document's shared shingles; keep those of possible partners."""

    def gather(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, size = unpack(rows, SIZE)
        doc, key, holders = unpack(rows, ANSWER)
        order = np.lexsort((size, ids))
        ids, size = ids[order], size[order]
        last = np.append(ids[1:] != ids[:-1], True)[: len(ids)]
        ids, size = ids[last], size[last]
        # The largest number told about a shingle is that of all its holders.
        order = np.argsort(key)
        doc, key, holders = doc[order], key[order], holders[order]
        if len(key):
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            holders = np.repeat(np.maximum.reduceat(holders, start), np.diff(np.append(start, len(key))))
        order = np.lexsort((key, holders, doc))
        doc, key = doc[order], key[order]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
        doc, key = doc[fresh], key[fresh]
        lo, hi = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
        # Similar documents share at least this many of either one's shingles.
        least = -(-percent * size // 100)
        partner = (size > 0) & (hi - lo >= least)
        out = {name: [] for name in ("shingles", "prefix", "set_id", "group_id")}
        for i in np.flatnonzero(partner):
            shared = key[lo[i] : hi[i]].astype(np.int64)
            alone = size[i] - len(shared)
            prefix = shared[: size[i] - least[i] + 1 - alone]
            mark = int(size[i]).to_bytes(8, "little") + (int(ids[i]).to_bytes(8, "little", signed=True) if alone else b"")
            out["shingles"].append(shared)
            out["prefix"].append(prefix)
            out["set_id"].append(hashlib.blake2b(mark + shared.tobytes(), digest_size=16).digest())
            out["group_id"].append(hashlib.blake2b(mark + prefix.tobytes(), digest_size=16).digest())
        yield pa.RecordBatch.from_pydict({"doc_id": ids[~partner], "n_shingles": size[~partner], **{k: pa.nulls(int((~partner).sum()), t) for k, t in _TYPES.items()}})
        yield pa.RecordBatch.from_pydict({"doc_id": ids[partner], "n_shingles": size[partner], **{k: pa.array(out[k], t) for k, t in _TYPES.items()}})

    return lambda batches: (sets for rows in by_piece(batches) for sets in gather(rows))


_TYPES = {"shingles": pa.list_(pa.int64()), "prefix": pa.list_(pa.int64()), "set_id": pa.binary(), "group_id": pa.binary()}


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by their whole shingle sets."""
    first, second = (sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    both = pairs.where("a <> b").distinct().join(first, "a").join(second, "b")
    return both.withColumn("common", F.size(F.array_intersect("s_a", "s_b"))).where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def _across(percent: int) -> Callable:
    """Link sets that ask a block to similar sets of larger components in it."""

    def across(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids, size, key = (block[name].combine_chunks() for name in ("id", "size", "held"))
        ids, size, bounds, key = ids.to_numpy(), size.to_numpy(), key.offsets.to_numpy(), key.values.to_numpy()
        part = np.array([(p["held"], p["part"]) for p in block["component"].to_pylist()], "i8,i8")
        links = []
        for row in asked.select(["doc_id", "n_shingles", "part"]).to_pylist() if len(ids) else []:
            own = np.sort(asked["shingles"][len(links)].values.to_numpy())
            at = np.minimum(np.searchsorted(own, key), len(own) - 1)
            common = np.add.reduceat(own[at] == key, bounds[:-1], dtype=np.int64)
            like = 100 * common >= percent * (size + row["n_shingles"] - common)
            like &= part != np.array((row["part"]["held"], row["part"]["part"]), part.dtype)
            # One link to each component is enough.
            links.append(ids[like][np.unique(part[like], return_index=True)[1]])
        a = np.repeat(asked["doc_id"].to_numpy(), [len(x) for x in links]) if links else []
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(np.concatenate(links) if links else [], pa.int64())})

    return across


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    A document's set holds its distinct windows of ``width`` words, letters
    A-Z in lower case; a shorter text is one window; a text without words, or
    null, has an empty set and no link. Two documents link when their sets'
    intersection is at least ``percent`` hundredths of their union.

    ``docs`` has ``doc_id`` (long) and ``text``, read from a table; other columns
    are ignored, and
    so are rows without an id. Rows that repeat an id count as one document. Returns one row
    for each id: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id that links reach.
    """
    docs = docs.where("doc_id is not null")
    at = layout(docs)
    found = shared_windows(docs, at, width, fold_case=True, whole_if_short=True)
    all_sets = written(sorted_by_piece(found, at.buckets).mapInArrow(_sets(percent), _SETS), "shingles")
    possible = all_sets.where("set_id is not null")

    # Equal sets count once, under their smallest document.
    same = possible.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    copies = possible.select("doc_id", "set_id").join(same, "set_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b")
    sets = written(possible.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "sets")

    # First pass: members with their group's head, groups with one hub for each prefix shingle.
    groups = sets.groupBy("group_id").agg(F.min("doc_id").alias("head"))
    members = sets.select(F.col("doc_id").alias("a"), "group_id").join(groups, "group_id")
    in_group = members.select("a", F.col("head").alias("b"))
    heads = sets.join(groups.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    # Sizes in one band are close enough to be compared with the same hub.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    tokens = heads.select("doc_id", band.alias("band"), F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token", "band").agg(F.min("doc_id").alias("b"), F.count("*").alias("held")).where("held > 1")
    stars = tokens.join(hubs, ["token", "band"]).select(F.col("doc_id").alias("a"), "b")
    links = written(_verified(in_group.union(stars), sets, percent), "links")
    linked = components(links)

    # Second pass: whoever shares a prefix shingle with another component asks the
    # blocks that hold it. Documents that met at one hub share their blocks, and of
    # two components the smaller one asks.
    near = stars.join(linked.withColumnRenamed("id", "b"), "b", "left").groupBy("a").agg(F.min(F.coalesce("component", "b")).alias("family"))
    placed = sets.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(near.withColumnRenamed("a", "doc_id"), "doc_id", "left")
    placed = placed.select("doc_id", "n_shingles", "prefix", F.coalesce("component", "doc_id").alias("part"), F.coalesce("family", "component", "doc_id").alias("family"))
    parts = placed.groupBy("part").agg(F.count("*").alias("held"))
    families = placed.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    placed = placed.join(parts, "part").join(families, "family")
    placed = written(placed.select("doc_id", "n_shingles", "prefix", F.struct("held", "part").alias("part"), F.struct("family", F.pmod(F.xxhash64("doc_id"), "blocks").alias("number")).alias("block")), "blocks")
    tokens = placed.select("doc_id", "n_shingles", "part", "block", F.explode("prefix").alias("token"))
    held = tokens.groupBy("token", "block").agg(F.max("part").alias("most"), F.min("n_shingles").alias("least_n"), F.max("n_shingles").alias("most_n"))
    near_size = F.expr(f"100 * n_shingles >= {percent} * least_n and 100 * most_n >= {percent} * n_shingles")
    asked = tokens.drop("block").join(held, "token").where(F.col("part") < F.col("most")).where(near_size).select("doc_id", "part", "block").distinct()
    asked = written(asked, "asked")
    # However many ask a block, a task compares a bounded piece of them with it.
    pieces = asked.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("pieces"))
    shingles = sets.select("doc_id", "n_shingles", "shingles")
    asked = asked.join(pieces, "block").withColumn("piece", F.pmod(F.xxhash64("doc_id", F.lit("piece")), "pieces")).drop("pieces").join(shingles, "doc_id")
    wanted = placed.select("doc_id", "part", "block").join(pieces, "block").join(shingles, "doc_id")
    wanted = wanted.select(F.col("doc_id").alias("id"), F.col("block").alias("held_in"), F.col("part").alias("component"), F.col("n_shingles").alias("size"), F.col("shingles").alias("held"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("for_piece"))
    more = asked.groupBy("block", "piece").cogroup(wanted.groupBy("held_in", "for_piece")).applyInArrow(_across(percent), "a long, b long")

    reached = components(links.union(more).union(copies))
    sizes = all_sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
