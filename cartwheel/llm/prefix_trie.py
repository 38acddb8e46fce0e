"""Which beginnings conversations share, as a tree of turns.

A model that reads the same first turns again can reuse its work on them. Each
node of the tree is a distinct sequence of first turns; its members are the
conversations that start with it.

Conversations are sorted by their turns, so those that share a beginning lie
side by side, and cut into shards of bounded size. In a shard, the digest of
every beginning gets a slot: its rank among the distinct digests, which is a
minimal perfect hash. A slot counts only if all its rows agree on last turn and
parent slot; otherwise the digests are drawn anew. Counts are scattered into
flat arrays by slot and summed up through the parents' slots, deepest first.

Only the beginnings of a shard's first and last conversation can go on in
other shards. They stay open, are merged over all shards and summed up in the
same way. These are two paths for every ``SHARD_ROWS`` turns, a small table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint

#: Turns and conversations that a shard holds at most, but for its last batch of rows.
SHARD_ROWS = 200_000

#: Ids of conversations that one row of an open node lists at most.
ID_CHUNK = 1000

#: A turn in 20 bytes: digest of role and text, and the text's length.
TURN = np.dtype([("digest", "<u8"), ("rest", "<u8"), ("length", ">u4")])

NODE = """depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
          saved_bytes long, ends_sha256 string, key binary, parent_key binary, length long, ids string"""


def _sum_up(depth: np.ndarray, parent: np.ndarray, adds: np.ndarray, totals: tuple[np.ndarray, ...]) -> None:
    """Add each node's totals to its parent's, deepest nodes first, where ``adds``."""
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for first, last in zip(bounds[-2::-1], bounds[:0:-1], strict=True):
        nodes = order[first:last]
        nodes = nodes[adds[nodes]]
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])


def _slots(turns: np.ndarray, depth: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """The slot of each conversation's beginnings, from 1, and for each slot a
    row that has it and the parent's slot (0 for the root)."""
    for salt in range(100):
        factors = np.random.default_rng(salt).integers(0, 2**63, depth.max(initial=0) + 1, np.uint64) * 2 + 1
        sums = np.cumsum(turns["digest"] * factors[depth])
        before = np.concatenate([np.zeros(1, np.uint64), sums])[starts]
        _, row, slot = np.unique(sums - np.repeat(before, sizes), return_index=True, return_inverse=True)
        slot = slot + 1
        parent = np.where(depth > 1, np.concatenate([[0], slot[:-1]]), 0)
        seen = row[slot - 1]
        if (turns == turns[seen]).all() and (parent == parent[seen]).all() and (depth == depth[seen]).all():
            return slot, row, parent[row]
    raise RuntimeError("no digest tells the beginnings of these conversations apart")


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of each beginning of one conversation, from the root on."""
    state, keys = hashlib.sha256(), []
    for turn in [b"", *(turn.tobytes() for turn in turns)]:
        state.update(turn)
        keys.append(state.digest())
    return keys


def _shard_nodes(conv: np.ndarray, sizes: np.ndarray, turns: np.ndarray) -> pd.DataFrame:
    """All nodes of one shard. Open ones have a ``key`` and lack what lies beyond them."""
    starts = np.cumsum(sizes) - sizes
    depth = np.arange(len(turns)) - np.repeat(starts, sizes) + 1
    slot, row, parent = _slots(turns, depth, starts, sizes)
    n = len(row) + 1
    parent, depth_of = np.concatenate([[0], parent]), np.concatenate([[0], depth[row]])
    length = np.concatenate([[0], turns["length"][row].astype(np.int64)])
    n_convs = np.bincount(slot, minlength=n)
    n_convs[0] = len(conv)
    smallest = np.full(n, conv.min())
    smallest[1:] = np.iinfo(np.int64).max
    np.minimum.at(smallest, slot, np.repeat(conv, sizes))

    keys = np.full(n, None, object)
    for i in (0, len(conv) - 1):
        path = slice(starts[i], starts[i] + sizes[i])
        keys[np.concatenate([[0], slot[path]])] = _path_keys(turns[path])
    closed = np.equal(keys, None)
    n_children = np.bincount(parent[1:][closed[1:]], minlength=n)
    leaves = ((n_children == 0) & closed).astype(np.int64)
    saved = np.where(closed, (n_convs - 1) * length, 0)
    _sum_up(depth_of, parent, closed, (leaves, saved))

    ends = np.zeros(len(conv), np.int64)
    ends[sizes > 0] = slot[(starts + sizes - 1)[sizes > 0]]
    order = np.argsort(ends, kind="stable")
    bounds = np.searchsorted(ends[order], np.arange(n + 1))
    ids, nothing = conv[order].tolist(), hashlib.sha256().hexdigest()
    digests, chunks = np.full(n, nothing, object), []
    for node in np.unique(ends).tolist():
        members = ids[bounds[node]:bounds[node + 1]]
        if closed[node]:
            digests[node] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
        else:
            chunks += [(keys[node], members[i], ",".join(map(str, members[i:i + ID_CHUNK])))
                       for i in range(0, len(members), ID_CHUNK)]

    open_parent = ~closed[parent]
    nodes = pd.DataFrame({
        "depth": depth_of, "conv_id": smallest,
        "parent_conv_id": pd.array(np.where(open_parent, 0, smallest[parent]), "Int64"),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": leaves, "saved_bytes": saved,
        "ends_sha256": np.where(closed, digests, None), "key": keys,
        "parent_key": np.where(open_parent, keys[parent], None), "length": length, "ids": None})
    nodes.loc[open_parent, "parent_conv_id"] = pd.NA
    nodes.loc[0, "parent_key"] = None
    listed = pd.DataFrame(chunks, columns=["key", "conv_id", "ids"])
    return pd.concat([nodes, listed.reindex(columns=nodes.columns).astype({"parent_conv_id": "Int64"})]) \
        if chunks else nodes


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations (``conv_id``, ``path``) into shards and give their nodes."""
    schema = pa.schema([(part.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
                         [part.split()[1]]) for part in NODE.split(",")])

    def nodes() -> pa.RecordBatch:
        shard = _shard_nodes(*(np.concatenate(parts) for parts in zip(*held, strict=True)))
        return pa.RecordBatch.from_pandas(shard, schema, preserve_index=False)

    held, rows = [], 0
    for batch in batches:
        path = batch.column("path")
        turns = np.frombuffer(b"".join(path.flatten().to_pylist()), TURN)
        held.append((batch.column("conv_id").to_numpy(), np.diff(path.offsets.to_numpy()).astype(np.int64), turns))
        rows += len(path) + len(turns)
        if rows >= SHARD_ROWS:
            yield nodes()
            held, rows = [], 0
    if rows:
        yield nodes()


def _finish_open(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sum up the open nodes of all shards, one row for each ``key``."""
    nodes = nodes.sort_values("key", ignore_index=True)
    parent = nodes["key"].searchsorted(nodes["parent_key"].where(nodes["depth"] > 0, nodes["key"]))
    depth, inner = nodes["depth"].to_numpy(), nodes["depth"].to_numpy() > 0
    nodes["n_children"] += np.bincount(parent[inner], minlength=len(nodes))
    leaves = nodes["n_leaves"].to_numpy() + (nodes["n_children"].to_numpy() == 0)
    saved = nodes["saved_bytes"].to_numpy() + (nodes["n_convs"].to_numpy() - 1) * nodes["length"].to_numpy()
    _sum_up(depth, parent, inner, (leaves, saved))
    above = pd.array(nodes["conv_id"].to_numpy()[parent], "Int64")
    above[~inner] = pd.NA
    return nodes.assign(n_leaves=leaves, saved_bytes=saved, parent_conv_id=above)


def _digest_ids(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each key's ids, from rows sorted by key and first id."""
    key, state = None, hashlib.sha256()
    for part in parts:
        done = []
        for next_key, ids in zip(part["key"], part["ids"], strict=True):
            if next_key != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = next_key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings that ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) have.

    Turns count in the order of ``turn``, null first; equal numbers are ordered
    by the digest of role and text, repeated rows stay. A null role or text is
    empty. Rows without a ``conv_id`` are ignored. ``conversations`` may list
    further ids, for conversations without turns. Other columns are ignored.

    Returns a row per node: ``conv_id`` (smallest member), ``depth`` (turns, 0
    for the root), ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes of the subtree, the
    node itself included), ``saved_bytes`` (text that needn't be read again in
    the subtree: a node's last text for each member but one) and ``ends_sha256``
    (digest of the ascending, comma-joined ids of members without further
    turns). No conversation gives no row.

    Each conversation's turns take 20 bytes apiece in one row, however many
    copies it has.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.unhex(F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                            F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    rows = turns.select("conv_id", F.struct("turn", turn.alias("entry")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("turn"))["entry"].alias("path")).orderBy("path", "conv_id"))

    nodes = checkpoint(paths.mapInArrow(_shards, NODE))
    closed = nodes.where(F.col("key").isNull())
    merged = nodes.where(F.col("key").isNotNull() & F.col("ids").isNull()).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), *[F.max(c).alias(c) for c in ("depth", "length")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.lit(None).cast("long").alias("parent_conv_id"))
    merged = checkpoint(merged.groupBy().applyInPandas(_finish_open, merged.schema))
    ends = (nodes.where(F.col("ids").isNotNull()).select("key", "conv_id", "ids").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInPandas(_digest_ids, "key binary, ends string"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    closed = closed.join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    merged = merged.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)))
    return closed.select(columns).unionByName(merged.select(columns))
