"""A Merkle tree over a dataset, with only every third level stored.

Each row becomes a leaf, the SHA-256 of its columns. Per group (say, per
language) the leaves ascend by key, and every eight consecutive nodes become
their parent until one remains. These roots, ordered by group, form a tree of
their own, whose root vouches for the whole dataset.

Of each tree only the leaves and every third level above them are kept. A proof
needs the siblings on the way to the root, so the levels between are computed
again from the 512 stored nodes below each stored one, hand out their siblings,
and are dropped. No task holds more than such a subtree, whatever the number of
rows or the size of a group.

A null group is a group and comes first. Rows with equal keys are ordered by
their digests. Columns that are not named are no part of a leaf. An empty
dataset has no leaves, proofs or root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiring_mart.llm.work import stored
from hiring_mart.operators.keys import rank_within_groups

ARITY = 8
STORED_EVERY = 3
SUBTREE = ARITY**STORED_EVERY
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: per column its bytes behind their count and a colon, or a dash for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: Column) -> Column:
    """The level above: the digest of every eight consecutive nodes."""
    firsts = F.sequence(F.lit(0), F.ceil(F.size(nodes) / ARITY) - 1)
    return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(nodes, (i * ARITY + 1).cast("int"), F.lit(ARITY)), ""), 256))


def _subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """One row per aligned subtree of a stored level, with the levels that lie in it.

    ``level0`` holds its stored nodes, ``level1`` and ``level2`` what was not
    stored, ``top`` the next stored node. A tree that ends within the subtree
    has null levels above its root.
    """
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / SUBTREE).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *more))).alias("nodes")
    )
    out = grouped.withColumn("level0", F.col("nodes.digest"))
    for level in range(1, STORED_EVERY + 1):
        needed = F.col("size") > ARITY ** (level - 1)
        out = out.withColumn(f"level{level}", F.when(needed, _parents(F.col(f"level{level - 1}"))))
    tops = [F.col(f"level{level}") for level in range(STORED_EVERY, -1, -1)]
    return out.withColumn("top", F.coalesce(*tops)[0])


@dataclass
class Forest:
    """The stored levels of some trees, leaves first: tree, size (nodes of the tree there), place, digest."""

    levels: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, name: str) -> Forest:
        """Trees over ``leaves`` (tree, size, place, digest, ...), each level stored before the next reads it."""
        levels = [leaves]
        largest = leaves.agg(F.max("size")).first()[0] or 0
        while largest > 1:
            above = _subtrees(levels[-1].where("size > 1")).select(
                "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), "place", F.col("top").alias("digest")
            )
            levels.append(stored(above, name))
            largest = -(-largest // SUBTREE)
        return cls(levels)

    def roots(self) -> DataFrame:
        """(tree, digest) of every tree's root: the one node of its highest level."""
        out = None
        for level in self.levels:
            single = level.where("size = 1").select("tree", "digest")
            out = single if out is None else out.union(single)
        return out

    def paths(self, above: DataFrame, *more: str) -> DataFrame:
        """Every leaf with the siblings on its way to the root and on.

        ``above`` gives for each tree the ``path`` from its root on, besides
        columns that all its leaves take over. A path has one step per level:
        the siblings' digests to the left and to the right, each joined.
        """
        carried = [c for c in above.columns if c not in ("tree", "path")]
        found = None
        for i in range(len(self.levels) - 1, -1, -1):
            extra = more if i == 0 else ()
            nodes = self.levels[i]
            ends = nodes.where("size = 1").join(above, "tree").select("tree", "place", "digest", *extra, "path", *carried)
            if found is not None:
                parents = found.select("tree", "place", F.col("path").alias("above"), *carried)
                below = _subtrees(nodes.where("size > 1"), *extra).join(parents, ["tree", "place"])
                ends = ends.union(_with_paths(below, extra, carried))
            found = stored(ends, "merkle-paths") if i else ends
        return found


def _step(level: str, at: Column) -> Column:
    """The siblings of the node at ``at``, null above a tree's root."""
    nodes, rest = F.col(level), at % ARITY
    left = F.slice(nodes, (at - rest + 1).cast("int"), rest.cast("int"))
    right = F.slice(nodes, (at + 2).cast("int"), (ARITY - 1 - rest).cast("int"))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _with_paths(subtrees: DataFrame, more: tuple, carried: list[str]) -> DataFrame:
    """The stored nodes of each subtree with their steps inside it, followed by those above it."""

    def path(i: Column) -> Column:
        steps = [
            F.when(F.col(f"level{k + 1}").isNotNull(), _step(f"level{k}", F.floor(i / ARITY**k))) for k in range(STORED_EVERY)
        ]
        return F.concat(F.array_compact(F.array(*steps)), F.col("above")).cast(_PATH)

    nodes = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), path(i).alias("path")))
    rows = subtrees.select("tree", F.explode(nodes).alias("at"), *carried)
    return rows.select("tree", "at.node.place", "at.node.digest", *[f"at.node.{c}" for c in more], "at.path", *carried)


@dataclass
class Manifest:
    """The stored trees of a dataset: one per group, and one over their roots."""

    groups: Forest
    whole: Forest

    @classmethod
    def build(cls, rows: DataFrame, digest: Column, key: str, group: str) -> Manifest:
        """The manifest of ``rows``, whose leaves are ``digest``, in order of ``key`` within ``group``."""
        # Text that sorts as the groups do, a null one first.
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"))
        groups = Forest.grow(_placed(leaves, ["key", "digest"]), "merkle-groups")
        roots = groups.roots().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("key"))
        return cls(groups, Forest.grow(_placed(roots, ["key"]), "merkle-whole"))

    def root(self) -> str | None:
        """The digest that vouches for every row, or None without rows."""
        row = self.whole.roots().first()
        return row["digest"] if row else None

    def _above(self) -> DataFrame:
        """For each group's tree its root (subroot), the root of all, and the path between them."""
        top = self.whole.roots().select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
        return self.whole.paths(top, "key").select(F.col("key").alias("tree"), "path", F.col("digest").alias("subroot"), "root")

    def proofs(self) -> DataFrame:
        """Every row's key, leaf, group root (subroot), root, and path of siblings from the leaf to the root."""
        return self.groups.paths(self._above(), "key").select("key", F.col("digest").alias("leaf"), "subroot", "root", "path")

    def verify(self, claims: DataFrame) -> DataFrame:
        """The proofs, and what they say about ``claims``: the digest that someone holds for each key.

        ``folded_root`` is where the claimed digest leads along its path, and
        ``verified`` whether that is the root. A row that nobody claims is not
        verified; keys must be unique. Claims meet the leaves before the paths
        are made, so that only digests are shuffled.
        """
        leaves, *higher = self.groups.levels
        claimed = leaves.join(claims.select("key", F.col("digest").alias("claimed")), "key", "left")
        proofs = Forest([claimed, *higher]).paths(self._above(), "key", "claimed")
        return proofs.select(
            "key", F.col("digest").alias("leaf"), "subroot", "root", "path", folded_root(F.col("claimed"), F.col("path")).alias("folded_root")
        ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves numbered from 0 within their tree, with the tree's size; ranked by many tasks, however large a tree."""
    leaves = stored(leaves, "merkle-leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    ranked = rank_within_groups(leaves, ["tree"], order).withColumn("place", F.col("rank") - 1).drop("rank")
    return stored(ranked.join(sizes, "tree").select("tree", "size", "place", "digest", "key"), "merkle-leaves")


def proof_text(path: Column) -> Column:
    """A path's sibling digests in one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when its siblings are those of the path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
