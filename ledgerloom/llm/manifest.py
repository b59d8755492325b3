"""A Merkle manifest of a corpus: one hash for all of it, and a proof for each document.

The documents of a source are the leaves of a tree, in the order of their ids; every run of
:data:`FANOUT` neighbours is hashed into their parent until one hash is left, the source's. The
sources' hashes are the leaves of one more tree, whose top stands for the whole corpus.

A level is built by spreading the children of each parent into one column per slot. All slots
together give the parent's hash; all but a child's own give the siblings that prove it. No
source, whatever its share of the rows, is ever sorted or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.warehouse import write_version
from ledgerloom.session import state_path

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"
_PART_BITS = 33  # monotonically_increasing_id has the partition above these bits
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Keep = Callable[[DataFrame, str], DataFrame]


def digest(*inputs: Column) -> Column:
    """SHA-256 of the inputs' text put together, as lower-case hex."""
    return F.sha2(F.concat(*inputs), 256)


def record(value: Column) -> Column:
    """A value as ``bytes:text``, or ``-`` for null, so that neighbouring values can't run together."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with its siblings, level by level."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _placed(nodes: DataFrame, order: list[str], keep: Keep, name: str) -> DataFrame:
    """Add ``place``, a node's position in its ``tree`` from 0, and the tree's ``size``.

    Nodes are sorted over all tasks by range; places follow from how many nodes of its tree
    each earlier task holds.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = keep(dealt.withColumn("at", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("part", F.shiftright("at", _PART_BITS))
    held = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    shifts = held.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = dealt.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("at", "part", "shift")


def _slots(nodes: DataFrame, child: str) -> DataFrame:
    """One row per parent of the trees that aren't finished, with a column for each child."""
    spread = (f"first(CASE WHEN place % {FANOUT} = {k} THEN struct({child}) END, true) AS slot{k}" for k in range(FANOUT))
    parents = nodes.where("size > 1").groupBy(
        "tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size")
    )
    return parents.agg(*map(F.expr, spread)).withColumn("hash", F.expr(f"sha2({_joined(range(FANOUT))}, 256)"))


def _joined(slots: range) -> str:
    """SQL for the hashes of some slots put together; empty slots add nothing."""
    return f"concat_ws({', '.join(["''", *(f'slot{k}.hash' for k in slots)])})"


def _children(parents: DataFrame, proofs: DataFrame) -> DataFrame:
    """Each child with its siblings put before the ``path`` of its parent."""
    each = ", ".join(
        f"struct({k} AS slot, slot{k} AS node, {_joined(range(k))} AS before, {_joined(range(k + 1, FANOUT))} AS after)"
        for k in range(FANOUT)
    )
    spread = parents.join(proofs, ["tree", "place"]).select("tree", "place", "subroot", "path", F.expr(f"explode(array({each}))").alias("child"))
    return spread.where("child.node is not null").select(
        "tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), "subroot",
        F.expr("concat(array(struct(child.before, child.after)), path)").alias("path"), "child.node",
    )


def _levels(leaves: DataFrame, keep: Keep, name: str) -> list[DataFrame]:
    """``leaves`` and the parents of every level above, up to where all trees have one node."""
    most = leaves.agg(F.max("size")).first()[0] or 1
    levels, child = [leaves], "hash, row"
    while most > 1:
        levels.append(keep(_slots(levels[-1], child), f"{name}_{len(levels)}"))
        most, child = -(-most // FANOUT), "hash"
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """``row, hash, subroot, path`` of all leaves; ``above`` has the path of each tree's top, if any."""
    def tops(level: DataFrame, *more: str) -> DataFrame:
        ends = level.where("size = 1").select("tree", "place", F.col("hash").alias("subroot"), *more)
        return ends.withColumn("path", F.array().cast(_PATH)) if above is None else ends.join(above, "tree")

    columns = ["tree", "place", "subroot", "path"]
    proofs = tops(levels[-1]).select(*columns)
    for parents, below in zip(levels[:1:-1], levels[-2:0:-1], strict=True):
        proofs = _children(parents, proofs).select(*columns).unionByName(tops(below).select(*columns))
    lone = tops(levels[0], "hash", "row").select("row", "hash", "subroot", "path")
    if len(levels) == 1:
        return lone
    return _children(levels[1], proofs).select("node.row", "node.hash", "subroot", "path").unionByName(lone)


def corpus_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Hash every document into one root and check each against it.

    Returns per row ``doc_id``, ``leaf`` (the hash of its five :data:`FIELDS`), ``subroot`` (of
    its source), ``root``, ``path`` (siblings before and after it on each level, lowest first),
    ``folded_root`` (the root that the text as ``received`` leads to; default: the text itself)
    and ``verified`` (whether that is the root).

    Null values have a hash of their own, and null is a source, the first one. Rows without an id
    come first; rows with the same id are ordered by their hash. An empty corpus has no rows.
    Other columns are ignored. Work files go to the session's shared folder.
    """
    spark = docs.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_version(df, state_path(spark, "manifest", name)))

    values = {c: F.col(c) for c in FIELDS}
    leaf = digest(*(record(v) for v in values.values()))
    found = leaf if received is None else digest(*(record(v) for v in (values | {"text": received}).values()))
    # Null comes before every other source, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    hashed = docs.select(tree, "doc_id", leaf.alias("hash"), found.alias("found"))
    hashed = keep(hashed.withColumn("found", F.when(F.col("found") != F.col("hash"), F.col("found"))), "leaves")

    leaves = _placed(hashed, ["doc_id", "hash"], keep, "sorted").withColumn("row", F.struct("doc_id", "found"))
    levels = _levels(leaves, keep, "level")
    subroots = [level.where("size = 1").select("tree", "hash") for level in levels]
    sources = subroots[0]
    for more in subroots[1:]:
        sources = sources.unionByName(more)
    sources = sources.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("source")).alias("row"), "hash")
    top = _levels(_placed(sources, ["row"], keep, "sources"), keep, "top")
    root = next((r["hash"] for r in top[-1].where("size = 1").select("hash").collect()), None)
    above = keep(_proofs(top, None).select(F.col("row.source").alias("tree"), "path"), "above")

    proved = _proofs(levels, above).select(
        "row.doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(root).alias("root"), "path",
        folded(F.coalesce("row.found", "hash"), F.col("path")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, checked against a copy in which a fifth of the texts lost their capitals."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(altered, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    siblings = F.aggregate("path", F.lit(""), lambda all_, level: F.concat(all_, level["before"], level["after"]))
    return corpus_manifest(docs, received=copy).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )
