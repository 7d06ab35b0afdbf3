"""A Merkle manifest of a document table, with a proof for every document.

Each document is a leaf.  The leaves of a group (here: a language), in order of
their ids, are hashed in runs of eight until one digest is left; the digests of
all groups, in order of their names, give the root in the same way.  A document's
proof is what stands before and after it in each of its runs; with it, anyone who
knows the root can tell whether a copy of the document is the original.

Trees are cut into superblocks of consecutive leaves:

1. Leaves are sorted across the cluster and stored with their places.
2. Every superblock is reduced to one digest.  These digests are far fewer; they
   form trees of the same kind, whose proofs are found first, in the same way.
3. Leaves and the one proof that their superblock needs from outside are
   cogrouped.  One pass over a superblock rebuilds its inner levels, joins inner
   and outer proof, and folds the received copies up to the root.

No task holds more than a superblock, however large a group is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescore.llm.tables import stored

ARITY = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "before array<string>, after array<string>"
NODE = "tree string, place bigint, size bigint, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of some columns, each written as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, from 0, and the ``size`` of the tree.

    Rows are sorted across all tasks; only the number of rows of each task and
    tree is summed up to find where its rows begin.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The generated id counts a task's rows below bit 33 and holds the task's number above.
    ordered = stored(ranged.withColumn("slot", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("slot", 33).alias("task")
    pieces = ordered.groupBy("tree", task).agg(F.min("slot").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return (
        ordered.withColumn("task", task)
        .join(pieces, ["tree", "task"])
        .withColumn("place", F.col("slot") + F.col("shift"))
        .drop("task", "slot", "shift")
    )


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The digests of a superblock and of each level above, up to its own digest.

    A tree that fits into one superblock ends where one digest is left; in a
    larger one every superblock rises by all levels.
    """
    levels = [digests]
    while len(levels) <= height and (size > ARITY**height or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _paths(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """What stands before and after each leaf of a superblock in its run, level by level."""
    out = []
    for place in range(len(levels[0])):
        before, after = [], []
        for level in levels[:-1]:
            start = place - place % ARITY
            before.append("".join(level[start:place]))
            after.append("".join(level[place + 1 : start + ARITY]))
            place //= ARITY
        out.append((before, after))
    return out


def _reduced(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree, place, size = nodes["tree"].iat[0], int(nodes["place"].iat[0]), int(nodes["size"].iat[0])
    top, width = _levels(nodes["digest"].tolist(), size, height)[-1][0], ARITY**height
    return pd.DataFrame({"tree": [tree], "place": [place // width], "size": [-(-size // width)], "digest": [top]})


def _with_paths(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """The nodes of a superblock with their whole proofs, in order of place."""
    nodes = nodes.sort_values("place")
    above = outer.iloc[0]
    paths = _paths(_levels(nodes["digest"].tolist(), int(nodes["size"].iat[0]), height))
    return nodes.assign(
        before=[[*before, *above["before"]] for before, _ in paths],
        after=[[*after, *above["after"]] for _, after in paths],
        root=above["root"],
    )


def _block(height: int) -> Column:
    return F.floor(F.col("place") / ARITY**height).cast("bigint").alias("block")


def superblocks(nodes: DataFrame, height: int) -> DataFrame:
    """One digest per superblock; these are the nodes of smaller trees."""
    rows = nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(height))
    return stored(rows.applyInPandas(lambda nodes: _reduced(nodes, height), NODE), "superblocks")


def tree_proofs(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, place, before, after, root)``: each node's proof up to the root of its own tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", none.alias("before"), none.alias("after"), F.col("digest").alias("root"))
    outer = tree_proofs(superblocks(nodes, height), height)

    def joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        return _with_paths(nodes, outer, height)[["tree", "place", "before", "after", "root"]]

    rows = nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(height))
    return rows.cogroup(outer.groupBy("tree", "place")).applyInPandas(joined, f"tree string, place bigint, {PATH}, root string")


def _folded(leaf: str, before: list[str], after: list[str]) -> str:
    for left, right in zip(before, after):
        leaf = digest(left + leaf + right)
    return leaf


def _audited(leaves: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    proven = _with_paths(leaves, outer, height)
    steps = [list(zip(b, a)) for b, a in zip(proven["before"], proven["after"])]
    folded = [_folded(*row) for row in zip(proven["received"], proven["before"], proven["after"])]
    return proven[["doc_id", "digest", "root"]].assign(
        subroot=outer["subroot"].iat[0],
        proof_sha256=[digest("".join(part for step in own for part in step)) for own in steps],
        folded_root=folded,
    )


def audit_documents(
    docs: DataFrame, received: dict[str, str] | None = None, group: str = "lang", height: int = 3
) -> DataFrame:
    """Prove every document, and check what was received for it against the root.

    ``received`` names the columns that hold the received values of some of
    ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; the others are
    taken as received unchanged.  Returns ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``, one row per row of ``docs``:
    ``proof_sha256`` is the digest of the whole proof, ``folded_root`` what the
    received document and the original's proof add up to, and ``verified``
    whether that is the root.  A superblock spans ``height`` levels, so a task
    holds 8**height leaves at a time.

    A null value differs from an empty one, and a null group is a group of its
    own, ahead of all others.  Rows sharing an id are leaves of their own, in
    order of their digests; rows without an id come first.  Further columns are
    ignored.  No documents give no rows.
    """
    received = received or {}
    leaves = docs.select(
        # Sorts like the group's name, with null first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        row_digest([F.col(c) for c in LEAF_COLUMNS]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in LEAF_COLUMNS]).alias("received"),
    )
    leaves = placed(leaves, ["doc_id", "digest", "received"])
    inner = stored(tree_proofs(superblocks(leaves, height), height), "proofs")

    subroots = inner.select(F.col("tree").alias("name"), F.col("root").alias("digest")).distinct()
    tops = placed(subroots.withColumn("tree", F.lit("")), ["name"])
    above = tree_proofs(tops, height).select("place", F.col("before").alias("b"), F.col("after").alias("a"), F.col("root").alias("top"))
    above = tops.select("place", F.col("name").alias("tree")).join(above, "place").drop("place")
    outer = inner.join(above, "tree").select(
        "tree",
        "place",
        F.concat("before", "b").alias("before"),
        F.concat("after", "a").alias("after"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
    )
    audited = (
        leaves.groupBy("tree", _block(height))
        .cogroup(outer.groupBy("tree", "place"))
        .applyInPandas(
            lambda leaves, outer: _audited(leaves, outer, height),
            "doc_id bigint, digest string, root string, subroot string, proof_sha256 string, folded_root string",
        )
    )
    return audited.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
