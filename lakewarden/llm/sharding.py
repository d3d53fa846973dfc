"""Shards of nearly equal bytes, by range partitioning at sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.
Keys sampled in proportion to document size give quantiles, the splitters of many
small ranges. Every range is measured, and ranges that turned out overfull are
subdivided by key. Only a text with too many copies for one part is divided by id.
Running totals over the parts place each document in a shard.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize

SAMPLES_PER_RANGE = 50
#: Rows per part of an overfull range; also bounds what one task orders.
SUBDIVISION_ROWS = 20_000
#: Equal texts that together take no more than this share of a shard stay in one shard.
UNDIVIDED_SHARE = 0.01
_PART = ["range", "slice", "copied", "piece"]


def sampled_splitters(rows: DataFrame, ranges: int) -> list[float]:
    """``ranges - 1`` or fewer rising quantiles of ``position``, weighted by ``size``.

    Each row is drawn with a probability proportional to its size; about
    ``SAMPLES_PER_RANGE`` keys per range reach the quantile sketch.
    """
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64(F.lit("splitter"), "position", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < chance)
    found = sample.agg(F.percentile_approx("position", [k / ranges for k in range(1, ranges)], 10_000)).first()[0]
    return sorted(set(found or []))


def subdivide(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``_PART``, whose order follows ``position``.

    Positions are hashes, so even slices of a range hold about equally many texts. What
    is too much for a slice are the copies of one text. Such a text gets ``piece`` numbers
    from its ids, and the texts between it and the next such text follow as a piece of
    their own.
    """
    ranges = rows.groupBy("range").agg(F.ceil(F.count("*") / SUBDIVISION_ROWS).alias("slices"), F.min("position").alias("low"), F.max("position").alias("high"))
    share = (F.col("position") - F.col("low")) / (F.col("high") - F.col("low") + 1)
    sliced = rows.join(F.broadcast(ranges), "range").withColumn("slice", F.floor(share * F.col("slices"))).drop("slices", "low", "high")
    copies = sliced.groupBy("range", "slice", "position").count().where(F.col("count") > SUBDIVISION_ROWS)
    pieces = F.ceil(F.col("count") / SUBDIVISION_ROWS).alias("pieces")
    large = materialize(copies.groupBy("range", "slice").agg(F.collect_list(F.struct("position", pieces)).alias("large")), "copied-texts")
    last = F.array_max(F.filter("large", lambda x: x["position"] <= F.col("position")))
    found = sliced.join(large, ["range", "slice"], "left").withColumn("last", last)
    own = F.pmod(F.xxhash64("doc_id", "row", F.lit("piece")), F.col("last.pieces"))
    piece = F.when(F.col("last.position") == F.col("position"), own).otherwise(F.coalesce("last.pieces", F.lit(0)))
    return found.withColumns({"copied": F.coalesce("last.position", F.lit(-1.0)), "piece": piece}).drop("large", "last")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shards: int = 24, ranges_per_shard: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8. The shards' sums of sizes
    differ by little more than one document or ``UNDIVIDED_SHARE``. Equal texts lie in one
    shard; if they take more than that share of a shard, a border may cut through them. ``slot`` numbers the rows of a
    shard from 0 without gaps. Rows that repeat an id and text get slots of their
    own. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        # 52 bits, which a double holds exactly.
        F.shiftrightunsigned(F.xxhash64(body), 12).cast("double").alias("position"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(sized, "sizes")
    splits = sampled_splitters(rows, shards * ranges_per_shard)
    if splits:
        borders = [-1.0, *(x for x in splits if x > -1.0), float("inf")]
        rows = Bucketizer(splits=borders, inputCol="position", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))

    placed = subdivide(rows)
    # Running totals over the parts of each range, and over the few ranges.
    sums = materialize(placed.groupBy(_PART).agg(F.sum("size").alias("bytes")), "parts")
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.groupBy("range").agg(F.sum("bytes").alias("bytes"))
    bases = ranges.select("range", F.coalesce(F.sum("bytes").over(earlier(Window.orderBy("range"))), F.lit(0)).alias("base"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = F.coalesce(F.sum("bytes").over(earlier(Window.partitionBy("range").orderBy(_PART[1:]))), F.lit(0))
    starts = sums.select(*_PART, within.alias("within")).join(F.broadcast(bases), "range").select(*_PART, (F.col("base") + F.col("within")).alias("start"), "total")

    inside = Window.partitionBy(_PART).orderBy("position", "doc_id", "row")
    texts = Window.partitionBy(_PART).orderBy("position")
    size_until = lambda window: F.coalesce(F.sum("size").over(window), F.lit(0))
    running = placed.join(starts, _PART).withColumns({
        "end": size_until(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "text_start": size_until(texts.rangeBetween(Window.unboundedPreceding, -1)),
        "text_end": size_until(texts.rangeBetween(Window.unboundedPreceding, 0)),
    })
    # A document goes where its middle lies, and so do equal texts as a whole if they are small.
    together = (F.col("text_end") - F.col("text_start")) * shards <= F.col("total") * UNDIVIDED_SHARE
    middle = F.col("start") + F.when(together, (F.col("text_start") + F.col("text_end")) / 2).otherwise(F.col("end") - F.col("size") / 2)
    sharded = running.withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    stored = materialize(sharded.select("doc_id", "size", "text_crc32", "position", "row", *_PART, "shard"), "shards")

    held = stored.groupBy("shard", *_PART).agg(F.count("*").alias("rows"))
    before = earlier(Window.partitionBy("shard").orderBy(_PART))
    offsets = held.select("shard", *_PART, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", *_PART).orderBy("position", "doc_id", "row")
    return stored.join(offsets, ["shard", *_PART]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(order) - 1).alias("slot")
    )
