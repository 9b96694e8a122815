"""A prefix tree of conversations: which of them begin with the same turns, and what sharing those turns saves.

Conversations are dealt in order of their ids to shards of 1,024 each.  In a
shard every turn at a position has a bitmap of the conversations that hold it
there.  A node of the tree is the set of conversations that begin with the same
turns; cutting its bitmap with those of the next position gives its children.
Nodes that several shards have are then brought together by a hash of their turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.sources.workdir import materialize

SHARD = 1024
SHARD_TURNS = 1 << 18
NODES = (
    "shard long, node long, parent long, end long, depth long, key binary, parent_key binary, "
    "n long, first long, bytes long, ends string"
)
NODE_TYPES = [pa.int64()] * 5 + [pa.binary()] * 2 + [pa.int64()] * 3 + [pa.string()]


def members(bits: int) -> Iterator[int]:
    """Places of the set bits, lowest first."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> list[tuple]:
    """Nodes of one shard in depth-first order, as rows of ``NODES``.

    A conversation is its id and its turns, each a digest and a length in bytes.
    ``end`` is the node after the subtree's last one.
    """
    postings, ending = defaultdict(int), defaultdict(int)
    for i, (_, turns) in enumerate(conversations):
        ending[len(turns)] |= 1 << i
        for place, (digest, _) in enumerate(turns):
            postings[place, digest] |= 1 << i
    nodes = []
    waiting = [((1 << len(conversations)) - 1, 0, None, b"", None, 0)]
    while waiting:
        bits, depth, parent, key, parent_key, size = waiting.pop()
        done, node = bits & ending[depth], len(nodes)
        ends = ",".join(str(conversations[i][0]) for i in members(done)) or None
        first = conversations[(bits & -bits).bit_length() - 1][0]
        nodes.append([conversations[0][0], node, parent, node + 1, depth, key, parent_key, bits.bit_count(), first, size, ends])
        left = bits ^ done
        while left:
            digest, size = conversations[(left & -left).bit_length() - 1][1][depth]
            child = left & postings[depth, digest]
            left ^= child
            waiting.append((child, depth + 1, node, hashlib.blake2b(key + digest, digest_size=16).digest(), key, size))
    for row in reversed(nodes[1:]):
        nodes[row[2]][3] = max(nodes[row[2]][3], row[3])
    return nodes


def build_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted turns into shards of ``size`` whole conversations and yields the nodes of each."""
    held, turns = [], 0

    def close() -> pa.RecordBatch:
        columns = zip(*shard_nodes(held), strict=True)
        names = [c.split()[0] for c in NODES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE_TYPES, strict=True)], names)

    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "bytes")), strict=True)
        for conv_id, own in groupby(rows, itemgetter(0)):
            found = [row[1:] for row in own if row[1] is not None]
            if held and held[-1][0] == conv_id:
                held[-1][1].extend(found)
            else:
                if len(held) == size or turns > SHARD_TURNS:
                    yield close()
                    held, turns = [], 0
                held.append((conv_id, found))
            turns += len(found)
    if held:
        yield close()


def end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's end lists, joined in order of their shards; a node's rows follow one another."""
    last, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if key == last:
                digest.update(b",")
            else:
                if digest:
                    keys.append(last)
                    found.append(digest.hexdigest())
                last, digest = key, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each node of a shard adds to the sums of the whole tree's node; a shard's rows follow one another."""
    names = ("conv_id", "depth", "parent_conv_id", "leaves", "saved")

    def add(rows: pa.Table) -> pa.RecordBatch:
        col = {c: rows[c].to_numpy() for c in ("end", "depth", "n", "first", "bytes", "conv_id", "n_children")}
        parent = rows["parent"].fill_null(0).to_numpy()
        # The shard with a node's smallest conversation counts the node itself.
        own = col["first"] == col["conv_id"]
        sums = []
        for value in (own & (col["n_children"] == 0), (col["n"] - own) * col["bytes"]):
            until = np.append(0, np.cumsum(value))
            sums.append(until[col["end"]] - until[:-1])
        above = pa.array(col["conv_id"][parent], mask=col["depth"] == 0)
        columns = [pa.array(col["conv_id"]), pa.array(col["depth"]), above, *(pa.array(x.astype(np.int64)) for x in sums)]
        return pa.RecordBatch.from_arrays(columns, names)

    held = []
    for batch in batches:
        starts = np.flatnonzero(batch["node"].to_numpy() == 0).tolist()
        for a, b in zip([0, *starts], [*starts, batch.num_rows], strict=True):
            if a in starts and held:
                yield add(pa.Table.from_batches(held))
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield add(pa.Table.from_batches(held))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0).

    ``turns`` has ``conv_id, turn, role, text``; null turn numbers come first, and
    rows of the same number are ordered by a digest of role and text.  A null role
    or text counts as empty.  ``conversations`` may name further ``conv_id``
    values that have no turns and so end at depth 0.  Rows without a conversation
    are left out; other columns are ignored; an empty table gives an empty result.

    Returns ``conv_id`` (the smallest conversation that begins with these turns),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children from here down), ``saved_bytes`` (text that need not be
    repeated from here down, if shared turns are kept once) and ``ends_sha256``, of
    the comma-joined ids of the conversations that end here.

    A shard holds digests and lengths, not texts, and only a conversation with
    over ``SHARD_TURNS`` turns makes it larger than that.  The digest of an end
    list is taken in one pass over its parts, so the list is never held at once.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_shards(batches, shard)

    role, text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        none = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(none, allowMissingColumns=True)
    stored = materialize(rows.where("conv_id is not null"))
    ordered = stored.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    nodes = materialize(ordered.select("conv_id", "digest", "bytes").mapInArrow(build, NODES))

    whole = nodes.groupBy("key").agg(
        F.min("first").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n").alias("n_convs"), F.first("parent_key").alias("parent_key")
    )
    children = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = materialize(whole.drop("parent_key").join(children, "key", "left").fillna(0, ["n_children"]))

    ends = nodes.where("ends is not null").repartition("key").sortWithinPartitions("key", "shard").select("key", "ends")
    ends = ends.mapInArrow(end_digests, "key binary, ends_sha256 string")
    local = nodes.drop("ends", "parent_key").join(whole.select("key", "conv_id", "n_children"), "key")
    sums = (
        local.repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInArrow(subtree_sums, "conv_id long, depth long, parent_conv_id long, leaves long, saved long")
        .groupBy("conv_id", "depth")
        .agg(F.max("parent_conv_id").alias("parent_conv_id"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    )
    ends_here = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    values = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return whole.join(ends, "key", "left").join(sums, ["conv_id", "depth"]).select(*values, ends_here)
