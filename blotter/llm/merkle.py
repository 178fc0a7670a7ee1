"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof ties each row to it.

The rows of each group, in order, are the leaves of a tree of their own; the
roots of these trees are the leaves of the tree above them.  A level is a
table of nodes with consecutive places.  Every node finds its siblings by an
equijoin on their computed places, and the first node of each run then emits
the parent, so that no task ever holds more than its share of a level, however
large a group is.

All digests are lower-case hexadecimal SHA-256 over concatenated text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage

_PART = 1 << 33  # monotonically_increasing_id numbers the rows of each partition from a multiple of this


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its UTF-8 length, a colon and its text, or ``-`` for null, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Manifest:
    """The stored tree of a dataset.

    ``rows`` has every leaf: the columns given, ``tree`` (its group's key),
    ``place`` and ``digest``.  ``groups`` has ``tree``, ``subroot`` and the
    ``above``, the steps from there to the root.  ``levels`` are the nodes of
    the groups' trees, leaves first.
    """

    rows: DataFrame
    groups: DataFrame
    levels: list[DataFrame]
    root: str | None
    arity: int

    def proofs(self) -> DataFrame:
        """Every row with ``subroot`` and ``proof``: the siblings to the ``left`` and ``right`` on each step up to the root."""
        steps = _steps_up(self.levels, self.arity)
        rows = self.rows.join(steps, ["tree", "place"]).join(self.groups, "tree")
        return rows.withColumn("proof", F.concat("steps", "above")).drop("steps", "above")


def build_manifest(rows: DataFrame, group: Column, order: Column, digest: Column, keep: list[Column], arity: int = 2) -> Manifest:
    """Build the tree over all ``rows``, whose leaves ascend by ``order`` within each ``group``.

    Groups ascend too, null first; null is a group like any other, and a null
    ``order`` comes first.  Rows equal in ``order`` ascend by digest, so that
    the root doesn't depend on how the table is stored; repeated rows are
    leaves of their own.  ``keep`` names what else to carry in ``Manifest.rows``.
    An empty table has no root (``None``) and no proofs.
    """
    # A null group's key is empty and sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = _numbered(rows.select(*keep, tree.alias("tree"), order.alias("_order"), digest.alias("digest")), ["_order", "digest"]).drop("_order")
    levels = _levels(leaves, arity)
    roots = _roots(levels)
    above = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    upper = _levels(above, arity)
    root = _roots(upper).first()
    steps = above.join(_steps_up(upper, arity), ["tree", "place"])
    groups = cut_lineage(steps.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("above")))
    return Manifest(leaves.drop("width"), groups, levels, root and root["digest"], arity)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along its ``proof``."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof from the leaf up, each level's from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stored rows with ``place``, their number from 0 within ``tree``, and ``width``, the rows of the tree.

    Rows are sorted over all tasks by ranges; a row's place is its number
    within its task plus what earlier tasks hold of the tree.
    """
    # The last key deals equal rows over several ranges.
    keys = ["tree", *order, "_dealt"]
    ranged = rows.withColumn("_dealt", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = cut_lineage(ranged.drop("_dealt").withColumn("_row", F.monotonically_increasing_id()))
    part = F.floor(F.col("_row") / _PART).alias("_part")
    parts = stored.groupBy("tree", part).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = "partition by tree"
    parts = parts.selectExpr(
        "tree", "_part", f"sum(_rows) over ({tree} order by _part) - _rows - _first as _shift", f"sum(_rows) over ({tree}) as width"
    )
    placed = stored.withColumn("_part", part).join(parts, ["tree", "_part"])
    return cut_lineage(placed.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The stored levels of all trees: ``tree``, ``width`` (nodes of the tree on this level), ``place``, ``digest``, and the siblings' digests to the ``left`` and ``right``."""
    width = leaves.agg(F.max("width")).first()[0] or 1
    nodes, levels = leaves.select("tree", "width", "place", "digest"), []
    while True:
        levels.append(cut_lineage(_with_siblings(nodes, arity)) if width > 1 else nodes.selectExpr("*", "'' as left", "'' as right"))
        if width == 1:
            return levels
        width = -(-width // arity)
        nodes = levels[-1].where(f"width > 1 and place % {arity} = 0").selectExpr(
            "tree",
            f"(width + {arity - 1}) div {arity} as width",
            f"place div {arity} as place",
            "sha2(concat(left, digest, right), 256) as digest",
        )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """One equijoin for each distance between siblings; with two to a run, the sibling's place is the own one with its last bit flipped."""
    slot = F.col("place") % arity
    found = nodes.withColumns({"left": F.lit(""), "right": F.lit("")})
    for distance in range(1, arity):
        other = (slot + distance) % arity
        sibling = nodes.select("tree", F.col("place").alias("_sibling"), F.col("digest").alias("_digest"))
        found = found.withColumn("_sibling", F.col("place") - slot + other).join(sibling, ["tree", "_sibling"], "left")
        digest = F.coalesce("_digest", F.lit(""))
        found = found.withColumns(
            {
                "left": F.when(other < slot, F.concat("left", digest)).otherwise(F.col("left")),
                "right": F.when(other > slot, F.concat("right", digest)).otherwise(F.col("right")),
            }
        ).drop("_sibling", "_digest")
    return found


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = levels[0].where("width = 1")
    for level in levels[1:]:
        roots = roots.union(level.where("width = 1"))
    return roots.select("tree", "digest")


def _steps_up(levels: list[DataFrame], arity: int) -> DataFrame:
    """For every leaf, the siblings on each level from itself up to its tree's root."""
    step = F.array(F.struct("left", "right"))
    none = F.filter(step, lambda _: F.lit(False))
    steps = levels[-1].select("tree", "place", none.alias("steps"))
    for level in reversed(levels[:-1]):
        parents = cut_lineage(steps).select("tree", F.col("place").alias("_parent"), F.col("steps").alias("_further"))
        inner = level.withColumn("_parent", F.when(F.col("width") > 1, F.expr(f"place div {arity}")))
        further = F.when(F.col("width") > 1, F.concat(step, "_further")).otherwise(none)
        steps = inner.join(parents, ["tree", "_parent"], "left").select("tree", "place", further.alias("steps"))
    return steps
