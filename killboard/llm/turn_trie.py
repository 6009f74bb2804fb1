"""The tree of all turns that conversations share from their start, with figures for each node.

Conversations are sorted by the ids of their turns and cut into range shards.
Each shard builds a ternary search tree of its own; a node on the path to the
shard's first or last conversation may go on in the next shard, and those few
are merged afterwards, shard by shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.session import scratch_dir

#: Bytes of a turn's id.
ID_BYTES = 16
#: Conversation ids that one row holds where a list of ids may span several shards.
IDS_IN_ROW = 10_000

_TURNS = "array<struct<id:string,chars:int>>"
_FIGURES = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
_PART = ("array<struct<conv_id:bigint,chars:int,n_convs:bigint,n_children:bigint,n_leaves:bigint,"
         "saved_tokens:bigint,ends:string>>")
_NODE = f"conv_id bigint, depth int, key binary, parent_key binary, {_FIGURES}"
_SHARD = (f"{_NODE}, parent_conv_id bigint, ids string, first_path binary, last_path binary, "
          f"left {_PART}, right {_PART}")
_EMPTY = hashlib.sha256(b"").hexdigest()


def encode_turns(rows: DataFrame) -> DataFrame:
    """Conversations as ids of their turns: conv_id, turns (id and code points of the text).

    ``rows`` needs conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are ordered by turn (null first), ties by role and
    text; repeated rows are repeated turns. Null roles and texts count as
    empty, and rows without a conv_id are left out. A turn's id is a digest of
    role and text, so equal turns have equal ids everywhere.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = F.sort_array(F.collect_list(turn))
    named = lambda t: F.struct(
        F.left(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"],
                               t["text"]).cast("binary"), 256), F.lit(2 * ID_BYTES)).alias("id"),
        F.length(t["text"]).alias("chars"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(whole.alias("turns"))
            .select("conv_id", F.transform("turns", named).cast(_TURNS).alias("turns")))


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[:depth * ID_BYTES], digest_size=ID_BYTES).digest()


def _join(ids: list[int]) -> str:
    return ",".join(map(str, ids))


class _Tree:
    """A ternary search tree over turn codes.

    Node 0 is the root, which has no turn. ``down`` leads to the search tree of
    a node's children, ``low`` and ``high`` to siblings with lower and higher
    codes. A node is always made after its parent.
    """

    def __init__(self) -> None:
        self.code, self.chars, self.parent, self.depth = [-1], [0], [-1], [0]
        self.down, self.low, self.high = [-1], [-1], [-1]

    def _add(self, code: int, chars: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.chars, chars), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.down, -1),
                              (self.low, -1), (self.high, -1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], chars: list[int]) -> int:
        """Add a sequence and return the node of its last turn."""
        node = 0
        for code, n in zip(codes, chars, strict=True):
            links, at = self.down, node
            while links[at] >= 0 and self.code[links[at]] != code:
                at = links[at]
                links = self.low if code < self.code[at] else self.high
            if links[at] < 0:
                links[at] = self._add(code, n, node)
            node = links[at]
        return node

    def path(self, node: int) -> list[int]:
        """Nodes from the root to ``node``."""
        out = []
        while node >= 0:
            out.append(node)
            node = self.parent[node]
        return out[::-1]


def _medians(n: int):
    """0 to n - 1, the middle of each range before its halves: keeps the search trees flat."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shard_rows(paths: list[bytes], chars: list[list[int]], ids: list[list[int]]) -> list[dict]:
    """Nodes of one shard whose distinct paths are sorted; ``ids`` has each path's conversations."""
    turns = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    codes = np.unique(turns, axis=0, return_inverse=True)[1].ravel().tolist()
    starts = np.cumsum([0, *(len(p) // ID_BYTES for p in paths)]).tolist()
    tree, last = _Tree(), [0] * len(paths)
    for i in _medians(len(paths)):
        last[i] = tree.insert(codes[starts[i]:starts[i + 1]], chars[i])
    size = len(tree.code)
    members, children, leaves, saved = ([0] * size for _ in range(4))
    first, ends = [None] * size, [_EMPTY] * size
    left, right = tree.path(last[0]), tree.path(last[-1])
    edge = {**dict.fromkeys(left, paths[0]), **dict.fromkeys(right, paths[-1])}
    for node, own in zip(last, ids, strict=True):
        members[node], first[node] = len(own), own[0]
        if node not in (last[0], last[-1]):
            ends[node] = hashlib.sha256(_join(own).encode()).hexdigest()
    rows = []
    for node in reversed(range(size)):
        up = tree.parent[node]
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if up >= 0:
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
    keys = {node: _key(path, tree.depth[node]) for node, path in edge.items()}
    part = lambda nodes: [{
        "conv_id": first[n], "chars": tree.chars[n], "n_convs": members[n],
        "n_children": children[n], "n_leaves": leaves[n], "saved_tokens": saved[n],
        "ends": ends[n]} for n in nodes]
    for node in range(size):
        if node not in edge:
            up = tree.parent[node]
            rows.append({"conv_id": first[node], "depth": tree.depth[node], "n_convs": members[node],
                         "n_children": children[node], "n_leaves": leaves[node],
                         "saved_tokens": saved[node], "ends": ends[node],
                         "parent_key": keys.get(up),
                         "parent_conv_id": None if up in edge else first[up]})
    rows.append({"conv_id": ids[0][0], "first_path": paths[0], "last_path": paths[-1],
                 "left": part(left), "right": part(n for n in right if n not in set(left))})
    for i in {0, len(paths) - 1}:
        rows += [{"conv_id": ids[i][k], "key": keys[last[i]], "ids": _join(ids[i][k:k + IDS_IN_ROW])}
                 for k in range(0, len(ids[i]), IDS_IN_ROW)]
    return rows


def _batches(rows: list[dict], schema: pa.Schema):
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[i:i + 10_000], schema=schema)


def _build_shards(sorted_paths: DataFrame) -> DataFrame:
    kind = StructType.fromDDL(_SHARD)

    def run(batches):
        paths, chars, ids = [], [], []
        for batch in batches:
            for path, own, conv in zip(*(batch.column(c).to_pylist()
                                         for c in ("path", "chars", "conv_id")), strict=True):
                if not paths or paths[-1] != path:
                    paths.append(path)
                    chars.append(own)
                    ids.append([])
                ids[-1].append(conv)
        if paths:
            yield from _batches(_shard_rows(paths, chars, ids), to_arrow_schema(kind))

    return sorted_paths.mapInArrow(run, kind)


def _merge_edges(shards: DataFrame) -> DataFrame:
    """Nodes on the edges of shards, each once.

    One task reads a row for each shard, in order, and holds one path.
    """
    kind = StructType.fromDDL(_NODE)
    add = ("n_convs", "n_children", "n_leaves", "saved_tokens")

    def merged(rows):
        open_, path = [], b""

        def close(depth: int):
            while len(open_) > depth:
                node = open_.pop()
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("chars")
                level = len(open_)
                if open_:
                    open_[-1]["n_children"] += 1
                    open_[-1]["n_leaves"] += node["n_leaves"]
                    open_[-1]["saved_tokens"] += node["saved_tokens"]
                yield {**node, "depth": level, "key": _key(path, level),
                       "parent_key": _key(path, level - 1) if level else None}

        for row in rows:
            first, same = row["first_path"], 0
            while (same + 1 < min(len(open_), len(row["left"])) and
                   path[same * ID_BYTES:(same + 1) * ID_BYTES]
                   == first[same * ID_BYTES:(same + 1) * ID_BYTES]):
                same += 1
            yield from close(same + 1)
            for node, new in zip(open_, row["left"]):
                node.update({c: node[c] + new[c] for c in add})
                node["conv_id"] = min(node["conv_id"], new["conv_id"])
                node["ends"] = new["ends"] if new["ends"] != _EMPTY else node["ends"]
            open_ += row["left"][len(open_):]
            path = first
            if row["right"] or len(row["last_path"]) != len(first):
                yield from close(len(row["last_path"]) // ID_BYTES + 1 - len(row["right"]))
                open_ += row["right"]
            path = row["last_path"]
        yield from close(0)

    def run(batches):
        rows = (r for b in batches for i in range(0, b.num_rows, 100)
                for r in b.slice(i, 100).to_pylist())
        yield from _batches(list(merged(rows)), to_arrow_schema(kind))

    return (shards.select("conv_id", "first_path", "last_path", "left", "right").coalesce(1)
            .sortWithinPartitions("first_path", "conv_id").mapInArrow(run, kind))


def _hash_ids(parts: DataFrame) -> DataFrame:
    """Digest of all ids of each key: key, all_ends. A task holds one row of ids at a time."""
    kind = StructType.fromDDL("key binary, all_ends string")

    def run(batches):
        key, digest, out = None, None, []
        for batch in batches:
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(),
                                strict=True):
                if own != key:
                    if key is not None:
                        out.append({"key": key, "all_ends": digest.hexdigest()})
                    key, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if key is not None:
            out.append({"key": key, "all_ends": digest.hexdigest()})
        yield from _batches(out, to_arrow_schema(kind))

    return (parts.select("key", "conv_id", "ids").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(run, kind))


def build_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the prefix tree of ``conversations``, which ``encode_turns`` describes.

    A node stands for a sequence of turns that some conversation starts with;
    the root has none. Returns per node conv_id (the smallest of its
    conversations), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (summed over its subtree: code points of a node's turn for
    each conversation but one) and ends_sha256 (digest of the ids, ascending
    and joined by commas, of the conversations that end there). Conversations
    without turns end at the root; without any there is no node.

    A very common start, or many copies of one conversation, are dealt to
    several shards. A task holds its shard's turn ids, never texts.
    """
    spark = conversations.sparkSession
    at = scratch_dir(spark, "turn-trie")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    (_build_shards(conversations
                   .select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars"))
                   .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
     .write.parquet(f"{at}/shards"))
    shards = spark.read.parquet(f"{at}/shards")
    edges = (_merge_edges(shards.where("first_path is not null"))
             .join(_hash_ids(shards.where("ids is not null")), "key", "left")
             .withColumn("ends", F.coalesce("all_ends", "ends")).drop("all_ends"))
    edges.write.parquet(f"{at}/edges")
    edges = spark.read.parquet(f"{at}/edges")
    inner = shards.where("depth is not null")
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", F.col("ends").alias("ends_sha256")]
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = (inner.drop("parent_conv_id").select(*edges.columns).unionByName(edges)
             .where("parent_key is not null").join(parents, "parent_key"))
    root = edges.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (inner.where("parent_key is null").select(*figures)
            .unionByName(below.select(*figures)).unionByName(root.select(*figures))
            .withColumn("depth", F.col("depth").cast("bigint")))
