"""Merkle manifest of a set of documents: one root digest that vouches for every row.

A leaf is the digest of a row's columns.  The leaves of each tree (by default one per language)
ascend by document id, and every eight neighbours make the node above, up to the tree's root; the
roots make a last tree in the same way.  A document is checked with the digests of its siblings on
the way to the root, without reading any other document.

Trees are cut into aligned blocks of four levels over at most 4096 nodes, each built by one task and
stored as one value; the roots of the blocks are the lowest nodes of the next blocks.  Within a block
the nodes lie in van Emde Boas order: the upper half of the levels first, then each subtree below it,
all of them ordered in the same way.  Nodes that a path visits one after another thus lie together
whatever the size of a memory page, and both building and reading find them by arithmetic alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from keelson.llm.storage import sent_if_small, stored
from keelson.operators import ordered

ARITY, BLOCK_HEIGHT = 8, 4
BLOCK = ARITY ** BLOCK_HEIGHT
#: Leaves that are put in order at a time.
CHUNK_ROWS = 50_000
_PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the columns' values as text, each preceded by its length in bytes; ``-`` is null."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


# ---------------------------------------------------------------- inside a block

@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a complete tree lie in van Emde Boas order: an array per level, root first."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    above, below = addresses(levels // 2), addresses(levels - levels // 2)
    first, size = sum(map(len, above)), sum(map(len, below))
    subtrees = first + size * np.arange(ARITY ** len(above))
    return above + tuple((subtrees[:, None] + level).ravel() for level in below)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(nodes: int) -> int:
    """Levels above ``nodes`` nodes within their block."""
    return min(BLOCK_HEIGHT, next(h for h in range(64) if ARITY ** h >= nodes))


def lay_out(nodes: list[str], height: int) -> bytes:
    """A block over its lowest nodes, with all nodes above them; missing nodes are zero."""
    places = addresses(height + 1)
    out = np.zeros((sum(map(len, places)), 32), np.uint8)
    for k, level in enumerate(reversed(places)):
        if k:
            nodes = [_hash("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
        out[level[:len(nodes)]] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, 32)
    return out.tobytes()


def sibling_paths(block: bytes, nodes: int, height: int) -> list[list[tuple[str, str]]]:
    """For each of the lowest nodes, the digests before and after it in its run, then those of the
    node above it, up to the root of the block."""
    stored_nodes = np.frombuffer(block, np.uint8).reshape(-1, 32)
    paths: list[list[tuple[str, str]]] = [[]]
    for depth, places in enumerate(addresses(height + 1)[1:], 1):
        n = -(-nodes // ARITY ** (height - depth))
        text = stored_nodes[places[:n]].tobytes().hex()
        paths = [[(text[64 * (i - i % ARITY):64 * i], text[64 * (i + 1):64 * min(n, i - i % ARITY + ARITY)]), *paths[i // ARITY]]
                 for i in range(n)]
    return paths


def fold(digest: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that ``digest`` and its siblings give."""
    for before, after in path:
        digest = _hash(before + digest + after)
    return digest


# ---------------------------------------------------------------- all blocks

def _in_blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """``members``, the nodes of each block by place."""
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    return nodes.groupBy("tree", "total", block).agg(F.array_sort(F.collect_list(F.struct("place", *columns))).alias("members"))


def _build(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for i in range(part.num_rows):
            nodes = part.column("digests")[i].as_py()
            block = lay_out(nodes, _height(part.column("total")[i].as_py()))
            yield pa.RecordBatch.from_arrays(
                [*part.slice(i, 1).select(["tree", "total", "block"]).columns, pa.array([len(nodes)]), pa.array([block[:32].hex()]), pa.array([block])],
                ["tree", "total", "block", "nodes", "root", "layout"])


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over ``tree, place, total, digest``, then blocks over their roots, until each tree has one root."""
    tiers = []
    while True:
        members = _in_blocks(nodes, "digest").select("tree", "total", "block", F.col("members.digest").alias("digests"))
        tiers.append(stored(members.mapInArrow(
            _build, "tree string, total long, block long, nodes long, root string, layout binary"), "blocks"))
        open_ = tiers[-1].filter(F.col("total") > BLOCK)
        if open_.isEmpty():
            return tiers
        nodes = open_.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).cast("long").alias("total"),
                             F.col("root").alias("digest"))


def _tree_roots(tiers: list[DataFrame]) -> DataFrame:
    out = [t.filter(F.col("total") <= BLOCK).select("tree", F.col("root").alias("digest")) for t in tiers]
    return stored(_all(out), "roots")


def _all(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _below(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tree, place, path`` of the lowest nodes of blocks whose own path is known."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for part in parts:
        for r in part.to_pylist():
            own = [(x["before"], x["after"]) for x in r["path"]]
            inside = sibling_paths(r["layout"], r["nodes"], _height(r["total"]))
            for at in range(0, len(inside), 512):
                some = [[{"before": a, "after": b} for a, b in x + own] for x in inside[at:at + 512]]
                first = r["block"] * BLOCK + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["tree"]] * len(some)), pa.array(range(first, first + len(some)), pa.int64()), pa.array(some, kind)],
                    ["tree", "place", "path"])


def _block_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, block, path`` of the lowest blocks; ``tops`` has the path of each tree's root."""
    known = None
    for tier in reversed(tiers):
        ended = tier.filter(F.col("total") <= BLOCK).select("tree", "block").join(tops, "tree")
        paths = ended if known is None else ended.unionByName(known)
        if tier is tiers[0]:
            return stored(paths, "paths")
        known = tier.join(paths, ["tree", "block"]).mapInArrow(_below, f"tree string, place long, path {_PATH}").withColumnRenamed("place", "block")


def _placed(leaves: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``place`` of each leaf in its tree, from 0, and ``total``, the tree's number of leaves."""
    leaves, chunk = ordered.in_chunks(leaves, [*keys, *order], CHUNK_ROWS)
    counts = sent_if_small(stored(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("total")), "totals"))
    numbered = ordered.row_number(leaves, keys, order, chunk, "place").withColumn("place", F.col("place") - 1)
    return numbered.join(counts, "tree")


@dataclass(frozen=True)
class Manifest:
    """``root``, and where each row lies: ``leaves`` has ``tree, place, total, doc_id, leaf``."""

    root: str | None
    columns: tuple[str, ...]
    leaves: DataFrame
    blocks: DataFrame
    paths: DataFrame
    tree_roots: DataFrame

    def verify(self, documents: DataFrame) -> DataFrame:
        """Checks ``documents`` as they are now against the manifest.

        Returns for each recorded row ``doc_id``, its ``leaf``, the ``subroot`` of its tree, the
        ``root``, ``proof_sha256`` (the digest of its siblings from its own run up to the root),
        ``folded_root`` (the root that the row gives now with those siblings) and ``verified``,
        whether that is the recorded one.  A row that is gone, or whose id now has several
        different rows, gives no root and is not verified.  Rows that were not recorded are left out.
        """
        now = documents.select(F.col("doc_id").alias("id"), row_digest(self.columns).alias("now")).groupBy("id").agg(
            F.when(F.min("now") == F.max("now"), F.min("now")).alias("now"))
        members = _in_blocks(self.leaves.join(now, F.col("doc_id").eqNullSafe(F.col("id")), "left"), "doc_id", "leaf", "now")
        kind = documents.schema["doc_id"].dataType
        root = self.root

        def check(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for i in range(part.num_rows):
                    r = {c: part.column(c)[i].as_py() for c in part.schema.names if c != "members"}
                    rows = part.column("members")[i].values
                    own = [(x["before"], x["after"]) for x in r["path"]]
                    paths = [x + own for x in sibling_paths(r["layout"], r["nodes"], _height(r["total"]))]
                    folded = [now and fold(now, path) for now, path in zip(rows.field("now").to_pylist(), paths)]
                    n = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [rows.field("doc_id"), rows.field("leaf"), pa.array([r["subroot"]] * n), pa.array([root] * n),
                         pa.array([_hash("".join(a + b for a, b in path)) for path in paths]), pa.array(folded, pa.string()),
                         pa.array([x == root for x in folded])],
                        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

        known = self.paths.join(self.tree_roots.withColumnRenamed("digest", "subroot"), "tree")
        return members.join(self.blocks.drop("total"), ["tree", "block"]).join(known, ["tree", "block"]).mapInArrow(
            check, T.StructType([T.StructField("doc_id", kind), *[T.StructField(c, T.StringType()) for c in (
                "leaf", "subroot", "root", "proof_sha256", "folded_root")], T.StructField("verified", T.BooleanType())]))


def build_manifest(documents: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   tree: str = "lang") -> Manifest:
    """The manifest of ``documents`` over ``columns``, with a tree for each value of ``tree``.

    Trees are ordered by their name in bytes, rows without a name first.  A null ``doc_id`` comes
    before all others, and rows that share an id are ordered by their digest.  An empty table has
    no root.  Other columns are not read.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = stored(documents.select(name.alias("tree"), "doc_id", row_digest(columns).alias("leaf")), "leaves")
    placed = stored(_placed(leaves, ["tree"], ["doc_id", "leaf"]), "places")
    tiers = _tiers(placed.withColumnRenamed("leaf", "digest"))
    roots = _tree_roots(tiers)
    names = stored(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "names")
    top = stored(_placed(names, ["tree"], ["name"]), "top")
    top_tiers = _tiers(top)
    root = _tree_roots(top_tiers).first()
    start = top.select("tree").distinct().withColumn("path", F.array().cast(_PATH))
    above = top_tiers[0].join(_block_paths(top_tiers, start), ["tree", "block"]).mapInArrow(_below, f"tree string, place long, path {_PATH}")
    tops = top.select("place", F.col("name").alias("tree")).join(above.select("place", "path"), "place").select("tree", "path")
    return Manifest(root and root["digest"], tuple(columns), placed, tiers[0], _block_paths(tiers, stored(tops, "tops")), roots)
