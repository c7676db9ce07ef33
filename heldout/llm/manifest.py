"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs.

Rows are the leaves of one tree per group. Up to eight consecutive nodes make a
parent, whose digest is that of their digests, until one node is left; the trees'
tops are in turn the leaves of a last tree. A node carries the interval of leaf
ranks that it covers. So an ancestor is a node whose interval contains a leaf's,
found by a join on the stretch of ranks in which it lies at its level, and the
siblings on the way up are what an ancestor's interval holds besides the child
that contains the leaf.

Digests are lowercase hex SHA-256. Ranks come from a sort over the whole cluster,
so a group may hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.scratch import Scratch
from heldout.operators.ranking import with_position
from heldout.plans.workspace import broadcast_if_small, scratch_folder

WIDTH = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PATH = "array<struct<left: string, right: string>>"
_FEW = 1 << 13


def row_digest(*fields: str | Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m.hash), "")


def _parents(children: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` over the nodes below, with their members and the interval of ranks they cover."""
    members = F.array_sort(F.collect_list(F.struct("lo", "hi", "hash")))
    more = children.where(F.col("size") > WIDTH ** (level - 1))
    return _noted(more.groupBy("tree", "size", F.floor(F.col("bucket") / WIDTH).alias("bucket")).agg(members.alias("members")), level)


def _noted(nodes: DataFrame, level: int) -> DataFrame:
    return nodes.select("tree", "size", F.lit(level).alias("level"), "bucket", "members", F.get("members", F.lit(0)).lo.alias("lo"),
                        F.element_at("members", -1).hi.alias("hi"), F.sha2(_joined(F.col("members")), 256).alias("hash"))


def _ancestors(lowest: DataFrame, higher: list[DataFrame], largest: int) -> DataFrame:
    """For each of the lowest nodes (tree, bucket), the siblings on its way up as ``upper``."""
    stretch = F.pow(F.lit(float(WIDTH)), F.col("level") - 1)
    low = lowest.select("tree", "size", F.col("bucket").alias("run"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                        F.explode(F.sequence(F.lit(2), F.lit(len(higher) + 1))).alias("level")).where(stretch < F.col("size"))
    low = low.select("tree", "run", "from", "to", "level", F.floor(F.col("run") / stretch).alias("bucket"))
    # Very many runs share the highest ancestors. Those are few, so they need no shuffle.
    few = [n for level, n in enumerate(higher, 2) if largest <= _FEW * WIDTH**level]
    many = higher[: len(higher) - len(few)]
    sides = [broadcast_if_small(reduce(DataFrame.union, few), 8 * _FEW)] if few else []
    sides += [reduce(DataFrame.union, many)] if many else []
    met = reduce(DataFrame.union, [low.join(side.drop("size", "hash"), ["tree", "level", "bucket"]) for side in sides]).where("lo <= `from` and `to` <= hi")
    left, right = F.filter("members", lambda m: m.hi <= F.col("from")), F.filter("members", lambda m: m.lo >= F.col("to"))
    step = F.struct("level", _joined(left).alias("left"), _joined(right).alias("right"))
    return met.groupBy("tree", F.col("run").alias("bucket")).agg(F.array_sort(F.collect_list(step)).alias("upper"))


def with_paths(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Each leaf with the digest of its tree's ``top`` and its ``path`` of siblings, lowest first.

    ``leaves`` has tree, rank (from 0 in each tree), size (leaves of the tree),
    hash and row (anything). A path is an array of (left, right): the siblings'
    digests on either side, end to end, so a leaf's digest folded through it
    gives the top. A tree of one leaf has an empty path.
    """
    own = F.struct(F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "hash", "row")
    runs = scratch.keep(leaves.groupBy("tree", "size", F.floor(F.col("rank") / WIDTH).alias("bucket")).agg(
        F.array_sort(F.collect_list(own)).alias("leaves")), "runs")
    largest = runs.agg(F.max("size")).first()[0] or 0
    members = F.transform("leaves", lambda x: F.struct(x.lo.alias("lo"), x.hi.alias("hi"), x.hash.alias("hash")))
    nodes = [_noted(runs.where("size > 1").select("tree", "size", "bucket", members.alias("members")), 1)]
    while WIDTH ** len(nodes) < largest:
        nodes.append(scratch.keep(_parents(nodes[-1], len(nodes) + 1), f"level-{len(nodes) + 1}"))
    tops = reduce(DataFrame.union, nodes).where("lo = 0 and hi = size").groupBy("tree").agg(F.max_by("hash", "level").alias("top"))
    if len(nodes) > 1:
        runs = runs.join(_ancestors(nodes[0], nodes[1:], largest), ["tree", "bucket"], "left")
    else:
        runs = runs.withColumn("upper", F.lit(None).cast("array<struct<level: int, left: string, right: string>>"))
    each = runs.join(broadcast_if_small(tops), "tree", "left").select("tree", "size", "top", "upper", "leaves", F.explode("leaves").alias("leaf"))
    left, right = F.filter("leaves", lambda m: m.lo < F.col("leaf.lo")), F.filter("leaves", lambda m: m.lo > F.col("leaf.lo"))
    first = F.array(F.struct(_joined(left).alias("left"), _joined(right).alias("right")))
    upper = F.transform("upper", lambda x: F.struct(x.left.alias("left"), x.right.alias("right")))
    path = F.when(F.col("size") == 1, F.array().cast(_PATH)).when(F.col("upper").isNull(), first).otherwise(F.concat(first, upper))
    return each.select("tree", F.col("leaf.hash").alias("hash"), F.coalesce("top", "leaf.hash").alias("top"), path.alias("path"), "leaf.row")


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The top digest that a leaf's digest gives with the siblings of ``path``."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda below, s: F.sha2(F.concat(s.left, below, s.right), 256))


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """The root over all rows, and each row's way to it: leaf, subroot, root, path and the row as ``row``.

    ``rows`` has ``leaf``, a digest, and any other columns. Each group has a tree
    of its own, whose leaves ascend by ``order``; the groups ascend too. Null
    comes first in both. Rows with equal ``order`` ascend by leaf, and equal rows
    are leaves of their own. An empty table has no root and gives no rows.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession)
    keyed = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("hash"), F.struct(*rows.columns).alias("row"))
    placed = with_position(keyed.orderBy(F.asc_nulls_first("group"), F.asc_nulls_first("order"), "hash"), scratch_folder(spark, "leaves"))
    # The place of its first row names a group's tree, so null is a group like any other.
    groups = scratch.keep(placed.groupBy(F.col("group").alias("same")).agg(F.min("position").alias("tree"), F.count("*").alias("size")), "groups")
    leaves = placed.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("same")))
    found = with_paths(leaves.select("tree", (F.col("position") - F.col("tree")).alias("rank"), "size", "hash", "row"), scratch)
    tops = with_position(found.select("tree", "top").distinct().orderBy("tree"), scratch_folder(spark, "tops"))
    upper = with_paths(tops.select(F.lit(0).cast("bigint").alias("tree"), F.col("position").alias("rank"), F.lit(groups.count()).alias("size"),
                                   F.col("top").alias("hash"), F.col("tree").alias("row")), scratch)
    upper = scratch.keep(upper.select(F.col("row").alias("tree"), F.col("top").alias("root"), F.col("path").alias("last")), "groups-to-root")
    return found.join(broadcast_if_small(upper), "tree").select(
        F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"), "row")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents by language, and an audit of it after some texts were lower-cased.

    The texts of a third of the documents, chosen by a checksum of their id, lose
    their capital letters A-Z; ``verified`` tells whether a document still leads to the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), row_digest(*FIELDS[:-1], changed).alias("now"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right)), "")
    audit = manifest(leaves, "lang", "doc_id").select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                                                      folded("row.now", "path").alias("folded_root"))
    return audit.withColumn("verified", F.col("folded_root") == F.col("root"))
