"""Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of one tree for each value of a column, and these trees' roots are
leaves of a last tree above them.  Each run of ``FANOUT`` neighbours becomes one node:
the hash of their digests.  A row's proof holds the digests beside it on every level.
With the proof and the row alone, anyone can compute the root anew.

A tree's rows lie in blocks of equal size.  Blocks exchange digests like the lines of a
butterfly network: in each round, groups of ``FANOUT`` aligned nodes send their digests to
the blocks of each other, and every block hashes the node above itself.  After the last
round each block knows the root and all that its proofs need, and no step goes
down the tree.  No task ever holds more than one block, or one node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.session import new_run_folder

FANOUT = 8
BLOCK_LEVELS = 4  # a block holds FANOUT ** BLOCK_LEVELS rows
DIGEST = 64  # hexadecimal digits
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values, each with its length in front so that none can pass for another; ``-`` is NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """Hash of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(rows: DataFrame, by: list[str], folder: str) -> DataFrame:
    """Adds ``place``, a row's number in its ``tree`` in the order of ``by``, and ``leaves``, the tree's row count.

    All rows are sorted at once, so a tree may be as large as it likes.
    """
    order = ["tree", *by]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), f"{folder}/sorted")
    task = F.shiftright("at", 33)
    # One row for each task and tree.
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("of"), "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("leaves"))
    runs = written(runs, f"{folder}/runs")
    return placed.join(runs, (task == F.col("task")) & F.col("tree").eqNullSafe(F.col("of"))).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "of", "task", "shift")


def ceiling(n: Column, by: int) -> Column:
    return F.floor((n + (by - 1)) / by)


def exchange(nodes: DataFrame, stride: int) -> DataFrame:
    """One round: nodes above ``stride`` blocks each learn their neighbours' digests and move up a level.

    A node that covers fewer blocks than its neighbours sends each of its digests to several of them.
    """
    width, place = F.col("width"), F.col("place")
    node = F.floor(place / stride)
    line = place % stride

    def size(of: Column) -> Column:
        return F.least((of + 1) * stride, width) - of * stride

    def receivers(of: Column) -> Column:
        lines = F.sequence(line, F.greatest(line, size(of) - 1), size(node))
        return F.transform(F.filter(lines, lambda x: x < size(of)), lambda x: of * stride + x)

    start = F.floor(node / FANOUT) * FANOUT
    group = F.sequence(start, F.least(start + FANOUT, ceiling(width, stride)) - 1)
    sent = nodes.select("tree", "width", F.struct(node.alias("node"), "digest").alias("message"), "proof", place.alias("sender"),
                        F.explode(F.flatten(F.transform(group, receivers))).alias("place"))
    got = sent.groupBy("tree", "place").agg(
        F.max("width").alias("width"), F.sort_array(F.collect_list("message")).alias("messages"),
        F.first(F.when(F.col("sender") == F.col("place"), F.col("proof")), ignorenulls=True).alias("proof"))
    own = F.floor(F.col("place") / stride)

    def joined(wanted) -> Column:
        return F.array_join(F.filter("messages", lambda m: wanted(m["node"]))["digest"], "")

    step = F.struct(joined(lambda n: n < own).alias("left"), joined(lambda n: n > own).alias("right"))
    grows = F.col("width") > stride  # otherwise this tree has reached its root
    return got.select("tree", "place", "width", F.when(grows, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(
        F.col("messages")[0]["digest"]).alias("digest"),
        F.when(grows, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"))


def butterfly(blocks: DataFrame, folder: str) -> DataFrame:
    """Root of its tree as ``digest``, and the ``proof`` up to it, for every block (``tree``, ``place``, ``width``, ``digest``)."""
    nodes = blocks.withColumn("proof", F.array().cast(PROOF))
    widest = blocks.agg(F.max("width")).first()[0] or 0
    stride = 1
    while stride < widest:
        nodes = exchange(nodes, stride)
        stride *= FANOUT
    return written(nodes, folder)


def build_manifest(rows: DataFrame, leaf: Column, tree: str, order: str, keep: list[str],
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's ``leaf``, its tree's ``subroot``, the ``root`` of all and the ``proof`` that leads there.

    ``leaf`` is the digest of a row, for instance ``row_digest``.  Rows with the same value of
    ``tree`` form one tree, NULL is a value of its own, and the trees stand in the order of these
    values, NULL first.  In a tree, leaves stand in order of ``order``, NULL first, and of their
    digests where it repeats.  A single leaf is its tree's root, and a single tree's root is the
    root of all.  An empty table gives no rows.  The columns ``keep`` are passed on.
    """
    folder = new_run_folder(rows.sparkSession, "manifest")
    leaves = written(rows.select(F.col(tree).alias("tree"), F.col(order).alias("by"), leaf.alias("leaf"),
                                 F.struct(*keep).alias("row")), f"{folder}/leaves")
    block_rows = FANOUT ** block_levels
    blocks = numbered(leaves, ["by", "leaf"], f"{folder}/leaf-order").groupBy(
        "tree", "leaves", F.floor(F.col("place") / block_rows).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "leaf", "row"))).alias("rows"))
    # On each level, the digests of a run of neighbours stand behind each other in one text.
    blocks = blocks.withColumn("nodes", F.col("rows")["leaf"])
    for level in range(block_levels):
        run = F.transform(F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FANOUT).cast("int")),
                          lambda i: F.array_join(F.slice("nodes", i * FANOUT + 1, F.lit(FANOUT)), ""))
        blocks = blocks.withColumn(f"runs{level}", F.when(F.col("leaves") > FANOUT ** level, run)).withColumn(
            "nodes", F.coalesce(F.transform(f"runs{level}", lambda run: F.sha2(run, 256)), "nodes"))
    blocks = written(blocks.withColumn("digest", F.col("nodes")[0]).drop("nodes"), f"{folder}/blocks")

    upper = butterfly(blocks.select("tree", "place", ceiling(F.col("leaves"), block_rows).alias("width"), "digest"),
                      f"{folder}/upper")
    trees = numbered(upper.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"),
                     ["name"], f"{folder}/tree-order")
    trees = written(trees, f"{folder}/trees")
    top = butterfly(trees.select("tree", "place", F.col("leaves").alias("width"), "digest"), f"{folder}/top")
    top = top.select("place", F.col("digest").alias("root"), F.col("proof").alias("top")).join(
        trees.select("place", "name"), "place").drop("place")
    above = upper.select(F.col("tree").alias("of"), F.col("place").alias("block"), F.col("digest").alias("subroot"), "proof").join(
        top, F.col("of").eqNullSafe(F.col("name"))).select("of", "block", "subroot", "root", F.concat("proof", "top").alias("above"))
    above = written(above, f"{folder}/above")

    def beside(i: Column, level: int) -> Column:
        """The digests beside the node over row ``i`` of a block, on one level."""
        run = F.col(f"runs{level}")[F.floor(i / FANOUT ** (level + 1)).cast("int")]
        at = (F.floor(i / FANOUT ** level) % FANOUT * DIGEST).cast("int")
        step = F.struct(F.substring(run, F.lit(1), at).alias("left"), F.substring(run, at + DIGEST + 1, F.lit(FANOUT * DIGEST)).alias("right"))
        return F.when(F.col(f"runs{level}").isNotNull(), F.array(step)).otherwise(F.array().cast(PROOF))

    found = F.transform("rows", lambda row, i: F.struct(
        row["row"].alias("row"), row["leaf"].alias("leaf"), F.concat(*[beside(i, level) for level in range(block_levels)]).alias("below")))
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("place") == F.col("block"))).select(
        "subroot", "root", "above", F.inline(found)).select(
        "row.*", "leaf", "subroot", "root", F.concat("below", "above").alias("proof"))
