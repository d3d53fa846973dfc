"""A Merkle tree over the rows of a dataset, with a proof for every row.

The leaves of each group stand in the order of their ids. Nothing is sorted for
that: each group has a bitmap of its ids, merged from all tasks, and a directory of
how many bits are set before each part of it. A row's place is the number of ids
before its own. Rows then meet in slots of 16 by place, level by level, so a group of
any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.operators.keys import dense_ids
from lakewarden.sources.tables import materialize

WIDTH = 16
#: A 64-bit word of the bitmap covers 2**6 ids; a directory node covers 2**10 of those below it.
_WORD_BITS = 6
_NODE_BITS = 10


def field_text(value: Column) -> Column:
    """A value so written that no two rows give the same text: "-" for null, else its
    UTF-8 length, ":" and itself."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_hash(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, values)), 256)


def proof_hash(path: Column) -> Column:
    """Digest of all sibling hashes on ``path``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when its siblings are those on ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _bit(id_: Column) -> Column:
    return id_.bitwiseAND(F.lit((1 << _WORD_BITS) - 1)).cast("int")


def _bitmap(rows: DataFrame) -> DataFrame:
    """(bucket, word, bits, rows): the ids of each bucket as the non-empty words of a bitmap."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("id")))
    return rows.groupBy("bucket", F.shiftright("id", _WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))


def _ranked_words(words: DataFrame, lowest: int, highest: int) -> DataFrame:
    """``words`` with the number of ids ``before`` each in its bucket.

    Counts are summed in a tree whose nodes have at most 2**10 children, so no task
    gets all words of a bucket.
    """
    levels = [words.select("bucket", F.col("word").alias("node"), F.bit_count("bits").cast("long").alias("ones"))]
    shift = _WORD_BITS
    while (highest >> shift) - (lowest >> shift) >= 1 << _NODE_BITS:
        shift += _NODE_BITS
        levels.append(levels[-1].groupBy("bucket", F.shiftright("node", _NODE_BITS).alias("node")).agg(F.sum("ones").alias("ones")))
    earlier = lambda *keys: F.coalesce(
        F.sum("ones").over(Window.partitionBy(*keys).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    before = levels[-1].select("bucket", "node", earlier("bucket").alias("before"))
    for level in reversed(levels[:-1]):
        children = level.withColumn("parent", F.shiftright("node", _NODE_BITS)).withColumn("within", earlier("bucket", "parent"))
        parents = before.select("bucket", F.col("node").alias("parent"), "before")
        before = children.join(parents, ["bucket", "parent"]).select("bucket", "node", (F.col("before") + F.col("within")).alias("before"))
    return words.join(before.withColumnRenamed("node", "word"), ["bucket", "word"])


def place_by_rank(rows: DataFrame) -> DataFrame:
    """``rows`` (bucket, id, hash and others) with ``place``, counted from 0 by id in each bucket.

    Where ids are null or repeated, new ones are dealt in the order of (id, hash), null first.
    """
    words = materialize(_bitmap(rows), "bitmap")
    found = words.agg(F.sum("rows").alias("rows"), F.sum(F.bit_count("bits")).alias("ones"), F.min("word").alias("low"), F.max("word").alias("high")).first()
    if found["rows"] is None:
        return rows.withColumn("place", F.lit(0).cast("long"))
    if found["rows"] != found["ones"]:
        # The last column spreads equal rows over the tasks that sort them.
        order = [F.col("bucket"), F.col("id").asc_nulls_first(), F.col("hash"), F.col("tie")]
        numbered = dense_ids(rows.withColumn("tie", F.xxhash64(F.monotonically_increasing_id())), order, id_col="number")
        return place_by_rank(numbered.withColumn("id", F.col("number")).drop("number", "tie"))
    ranked = _ranked_words(words, found["low"] << _WORD_BITS, found["high"] << _WORD_BITS).select("bucket", "word", "bits", "before")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit(F.col("id"))))
    placed = rows.withColumn("word", F.shiftright("id", _WORD_BITS)).join(ranked, ["bucket", "word"])
    return placed.withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).drop("word", "bits", "before")


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, and (bucket, size, hash) of the node that remains of each bucket.

    ``nodes`` has (bucket, place, size, hash, row), ``size`` being the number of nodes in
    the bucket. A run holds up to WIDTH nodes as ``children``, and their common hash.
    """
    runs, tops, reach = [], None, 1
    while reach == 1 or reach < largest:
        met = nodes.groupBy("bucket", F.shiftright("place", 4).alias("run")).agg(
            F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "hash", "row"))).alias("children")
        )
        common = F.sha2(F.array_join("children.hash", ""), 256)
        runs.append(materialize(met.withColumn("hash", F.when(F.col("size") == 1, F.col("children")[0]["hash"]).otherwise(common)), "runs"))
        reach *= WIDTH
        top = runs[-1].where(F.col("size") <= reach).select("bucket", "size", "hash")
        tops = top if tops is None else tops.unionByName(top)
        nodes = runs[-1].where(F.col("size") > reach).select("bucket", F.col("run").alias("place"), "size", "hash", F.lit(None).cast("int").alias("row"))
    return runs, tops


def _descend(runs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(bucket, place, hash, row, path) of every node that the lowest runs hold.

    ``tops`` gives the path above each bucket's last node, (bucket, size, path). On the way
    down, each node puts its siblings in front of its parent's path.
    """
    above = None
    for level in range(len(runs) - 1, -1, -1):
        ends_here = F.col("size") <= WIDTH ** (level + 1)
        if level:
            ends_here &= F.col("size") > WIDTH**level
        ended = tops.where(ends_here).select("bucket", F.lit(0).cast("long").alias("run"), "path")
        above = ended if above is None else ended.unionByName(above.select("bucket", F.col("place").alias("run"), "path"))
        opened = runs[level].join(above, ["bucket", "run"]).select("bucket", "size", "path", "children", F.posexplode("children").alias("slot", "child"))
        hashes = F.col("children.hash")
        step = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), F.col("slot")), "").alias("left"),
            F.array_join(F.slice(hashes, F.col("slot") + 2, F.lit(WIDTH)), "").alias("right"),
        )
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
        above = opened.select("bucket", "child.place", "child.hash", "child.row", path.alias("path"))
    return above


def merkle_paths(rows: DataFrame, id_col: str, group_col: str, leaf: Column, keep: dict[str, Column]) -> DataFrame:
    """(``keep``..., place, leaf, subroot, root, path) for every row of ``rows``.

    ``leaf`` is the hash of a row. In each group (null is one) the leaves stand by id,
    and runs of 16 are hashed together until one node remains, the subroot. Subroots in
    the order of their groups, null first and then by UTF-8 bytes, give the root in the
    same way. ``path`` lists the siblings from the leaf up to the root, as structs of the
    hashes ``left`` and ``right`` of the node. ``place`` counts a group's leaves from 0.

    Null ids come first, and rows with one id stand in the order of their leaves. ``keep``
    names the columns to carry along. An empty table gives no rows.
    """
    bucket = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = F.struct(*(column.alias(name) for name, column in keep.items()))
    leaves = materialize(rows.select(bucket.alias("bucket"), F.col(id_col).cast("long").alias("id"), leaf.alias("hash"), kept.alias("row")), "leaves")
    sizes = materialize(leaves.groupBy("bucket").agg(F.count("*").alias("size")), "sizes")
    largest, groups = sizes.agg(F.max("size"), F.count("*")).first()
    runs, tops = _grow(place_by_rank(leaves).drop("id").join(sizes, "bucket"), largest or 0)

    # The subroots are the leaves of one more tree.
    ordered = dense_ids(tops, [F.col("bucket")], start=-1, id_col="place")
    subroots = ordered.select(
        F.lit("").alias("bucket"), "place", F.lit(groups).cast("long").alias("size"), "hash",
        F.struct(F.col("bucket").alias("bucket"), F.col("size").alias("size")).alias("row"),
    )
    upper_runs, top = _grow(subroots, groups)
    top = materialize(top, "root")
    root = top.first()
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    upper = _descend(upper_runs, top.withColumn("path", no_path))
    known = materialize(upper.select("row.bucket", "row.size", F.col("hash").alias("subroot"), "path"), "subroots")

    found = _descend(runs, known).join(known.select("bucket", "subroot"), "bucket")
    return found.select(
        *(F.col("row")[name].alias(name) for name in keep),
        "place", F.col("hash").alias("leaf"), "subroot", F.lit(root["hash"] if root else None).cast("string").alias("root"), "path",
    )
