"""A Merkle manifest of a dataset: a root that any change alters, and a proof for each row.

Rows are leaves. Each source has a tree in which every three consecutive nodes have one parent, and
the roots of these trees are the leaves of one more tree. A row's proof holds the other children of
each parent above it, so that anyone can compute the root from the row and its proof alone.

Leaves lie in blocks of 3^8. Each block is one subtree, which a task hashes by itself. Then blocks
exchange roots as in a butterfly network: in round r, a block meets those whose number differs only
in the r-th digit to base three. They swap the roots of the subtrees that they have got so far, and
each hashes the parent for itself. So all blocks know all nodes above them after the last round, and
nothing has to be passed down from the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.llm.workspace import Workspace

FANOUT = 3
BLOCK_LEVELS = 8

#: For each parent from the leaf up: the digests of its children before and after the node below.
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts, one after the other, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; NULL as -."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _numbered(rows: DataFrame, order: str, stored: Workspace, name: str) -> DataFrame:
    """``rows`` with ``_position``, counted from 0 within each ``_tree``, and ``_leaves``, the tree's size.

    Rows are dealt out by range, so a large tree takes many tasks. ``_tie`` tells equal rows apart.
    """
    key = ["_tree", order, "_leaf", "_tie"]
    rows = stored.store(rows.withColumn("_tie", F.monotonically_increasing_id()), f"{name}-leaves")
    placed = stored.store(
        rows.repartitionByRange(*key).sortWithinPartitions(*key)
        .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()),
        f"{name}-sorted")
    stored.discard(f"{name}-leaves")
    whole = Window.partitionBy("tree")
    # One row for each tree in each part.
    starts = placed.groupBy(F.col("_tree").alias("tree"), F.col("_part").alias("part")).agg(
        F.min("_at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(whole).alias("_leaves"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(starts, F.col("_tree").eqNullSafe(F.col("tree")) & (F.col("_part") == F.col("part"))).select(
        *rows.columns, (F.col("_at") + F.col("shift")).alias("_position"), "_leaves")


def _levels(leaves: list[str], height: int | None) -> list[list[str]]:
    """All levels of a subtree, leaves first, up to ``height`` parents or else to a single node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        nodes = levels[-1]
        levels.append([hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest()
                       for i in range(0, len(nodes), FANOUT)])
    return levels


def _block_levels(rows: pa.Table, height: int) -> list[list[str]]:
    """The levels of a block. A tree of one block ends at its root; the blocks of others are equally high."""
    whole = rows.column("_leaves")[0].as_py() <= FANOUT ** height
    return _levels(rows.column("_leaf").to_pylist(), None if whole else height)


def _block_roots(leaves: DataFrame, height: int) -> DataFrame:
    """A row for each block: _tree, _block, blocks (of the tree), node, proof (empty so far)."""
    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_position")
        return rows.slice(0, 1).select(["_tree", "_block", "_leaves"]).append_column(
            "node", pa.array(_block_levels(rows, height)[-1]))

    size = FANOUT ** height
    return leaves.select("_tree", "_block", "_leaves", "_position", "_leaf").groupBy("_tree", "_block").applyInArrow(
        root, "_tree string, _block long, _leaves long, node string").select(
        "_tree", "_block", F.expr(f"(_leaves + {size - 1}) div {size}").alias("blocks"), "node",
        F.array().cast(PROOF).alias("proof"))


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: blocks that differ in one digit swap the roots of their subtrees of ``span`` blocks.

    The last subtree of a tree may have fewer blocks than the others. Each then serves several partners.
    """
    own, subtree = F.expr(f"_block % {span}"), F.expr(f"_block div {span}")
    size = F.least(F.lit(span), F.col("blocks") - subtree * span)
    receives = F.when(F.col("partner") == own, F.struct("_block", "proof"))
    met = blocks.withColumn("partner", F.explode(F.sequence(own, F.lit(span - 1).cast("long"), size))).groupBy(
        "_tree", "blocks", F.expr(f"_block div {span * FANOUT}").alias("parent"), "partner").agg(
        F.collect_list(F.struct((subtree % FANOUT).alias("child"), "node", receives.alias("receiver"))).alias("met"))
    children = F.array_sort("met", lambda a, b: (a["child"] - b["child"]).cast("int"))

    def nodes(condition) -> Column:
        return F.array_join(F.transform(F.filter("children", condition), lambda child: child["node"]), "")

    here = F.col("member.child")
    step = F.struct(nodes(lambda child: child["child"] < here).alias("before"),
                    nodes(lambda child: child["child"] > here).alias("after"))
    return met.withColumn("children", children).withColumn("member", F.explode("children")).where(
        "member.receiver is not null").select(
        "_tree", "member.receiver._block", "blocks", digest(nodes(lambda child: F.lit(True))).alias("node"),
        F.concat("member.receiver.proof", F.array(step)).cast(PROOF).alias("proof"))


def _above_blocks(leaves: DataFrame, height: int, stored: Workspace, name: str) -> DataFrame:
    """For each block: _tree, _block, the tree's root as ``node``, and the proof of the block's own root."""
    blocks, span, finished = stored.store(_block_roots(leaves, height), f"{name}-blocks"), 1, []
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    while span < most:
        finished.append(blocks.where(F.col("blocks") <= span))
        blocks = stored.store(_exchange(blocks.where(F.col("blocks") > span), span), f"{name}-round-{span}")
        span *= FANOUT
    return reduce(DataFrame.unionByName, finished, blocks).select("_tree", "_block", "node", "proof")


def _proofs(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``leaves`` with the other columns of ``above``, and the proof of each leaf before that of its block."""
    added = [field for field in above.schema if field.name not in ("_tree", "_block", "proof")]
    names = [*leaves.columns, *(field.name for field in added), "proof"]

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("_position")
        levels, before, after, places = _block_levels(rows, height), [], [], []
        for level, nodes in enumerate(levels[:-1]):
            places.append(len(before) + np.arange(len(rows)) // FANOUT ** level)
            for i in range(len(nodes)):
                first = i - i % FANOUT
                before.append("".join(nodes[first:i]))
                after.append("".join(nodes[i + 1:first + FANOUT]))
        for step in block.column("proof")[0].as_py():
            places.append(np.full(len(rows), len(before)))
            before.append(step["before"])
            after.append(step["after"])
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           ["before", "after"])
        taken = np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64)
        same = [pa.repeat(block.column(field.name)[0], len(rows)) for field in added]
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(places), pa.int32()),
                                          steps.take(pa.array(taken)))
        return pa.Table.from_arrays([*rows.columns, *same, proofs], names=names)

    schema = StructType([*leaves.schema, *added, *StructType.fromDDL(f"proof {PROOF}")])
    return leaves.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_block")).applyInArrow(prove, schema)


def merkle_manifest(docs: DataFrame, columns: Sequence[str], source_col: str = "source", id_col: str = "doc_id",
                    keep: Sequence[Column] = (), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A row for each row of ``docs``: the id, leaf, subroot, root, proof, and the columns ``keep``.

    ``leaf`` is the digest of the ``columns``, ``subroot`` the root of the row's source and ``root`` that
    of the dataset. Within a source, leaves are in ascending order of their ids (NULL first, equal ids by
    leaf); sources are in order of their UTF-8 bytes, NULL first. A tree of one leaf has that leaf as its root.
    """
    stored = Workspace(docs.sparkSession, "manifest")
    block = F.expr(f"_position div {FANOUT ** block_levels}").alias("_block")
    leaves = docs.select(F.col(source_col).cast("string").alias("_tree"), F.col(id_col),
                         row_digest(*map(F.col, columns)).alias("_leaf"), *keep)
    leaves = stored.store(_numbered(leaves, id_col, stored, "rows").select("*", block), "rows")
    above = _above_blocks(leaves, block_levels, stored, "rows")

    sources = above.where("_block = 0").select(
        F.lit("").alias("_tree"), F.col("_tree").alias("source"), F.col("node").alias("_leaf"))
    sources = stored.store(_numbered(sources, "source", stored, "sources").select("*", block), "sources")
    top = _proofs(sources, _above_blocks(sources, block_levels, stored, "sources"), block_levels).select(
        "source", F.col("node").alias("root"), F.col("proof").alias("top_proof"))

    above = above.join(top, F.col("_tree").eqNullSafe(F.col("source"))).select(
        "_tree", "_block", F.col("node").alias("subroot"), "root", F.concat("proof", "top_proof").alias("proof"))
    others = [name for name in leaves.columns if not name.startswith("_") and name != id_col]
    return _proofs(leaves, above, block_levels).select(
        id_col, F.col("_leaf").alias("leaf"), "subroot", "root", "proof", *others)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of the ``documents`` table, and whether it finds out an altered copy.

    In the copy, documents whose decimal id has an even CRC-32 have lost their line feeds.
    Columns: doc_id; leaf, subroot and root; proof_sha256, the digest of all digests of the proof;
    folded_root, which the copy leads to with that proof; verified, whether that is the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    copy = row_digest(*map(F.col, columns[:-1]), F.coalesce(altered, "text")).alias("copy_leaf")
    manifest = merkle_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"), columns, keep=[copy])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root(F.col("copy_leaf"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
