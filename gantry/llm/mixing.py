"""Mixing of sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal size. The mix is a row of slots, one block each. The golden-ratio sequence
gives every slot a point between 0 and 1, and the source whose share of the
cumulative targets holds that point fills the slot. Any stretch of the mix is
therefore close to the target weights. The r-th slot of a source takes its r-th
block, and starts again at the first when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.llm.common import WORD_PATTERN, numbered, stage
from gantry.operators.ordering import dense_positions

GOLDEN = 0x9E3779B97F4A7C15  # fractional part of the golden ratio, in units of 1 / 2**64
FAR = 1 << 20  # slots
WEIGHTS = (3, 1, 2)
BLOCK = 64
MAX_PASSES = 2


def source_targets(
    sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES
) -> DataFrame:
    """``source, source_size, target, low, high`` for each source of ``source, size`` rows.

    Sources take the ``weights`` in turn, in code-point order with null last.
    Targets add up to ``share`` of all sizes. A target stops at ``max_passes``
    times its source's size and the excess is shared out again by weight, which
    is to find the level at which the capped sum reaches the total.
    ``low`` and ``high`` bound the source's part of the unit interval. The
    windows see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * max_passes
    weighed = sources.select("*", turn.alias("turn"), weight.alias("weight"), cap.alias("cap"))

    everyone = Window.partitionBy()
    # Sources reach their caps in this order as the level rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    upto = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("cap").over(upto), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(upto), F.lit(0))
    level = F.greatest(left, F.lit(0.0)) / open_weight
    # At the first source that stays below its cap, the level is final.
    final = F.min(F.when(level * F.col("weight") <= F.col("cap"), F.struct("_order", level.alias("level"))))
    ordered = weighed.withColumn("_order", F.row_number().over(rising))
    levelled = ordered.withColumn("_level", final.over(everyone)["level"])
    target = F.least(F.col("cap").cast("double"), F.col("_level") * F.col("weight"))
    shares = levelled.withColumn("target", F.coalesce(target, F.col("cap").cast("double")))
    high = F.sum("target").over(Window.orderBy("turn"))
    total = F.nullif(F.sum("target").over(everyone), F.lit(0.0))
    return shares.select(
        "source", "source_size", "target", ((high - F.col("target")) / total).alias("low"), (high / total).alias("high")
    )


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots of the mix in order: ``slot, source, turn`` (0, 1, 2, ... within the source).

    Slots and shares meet in equal cells of the unit interval, over which the
    points are spread evenly, so no source's slots gather in one task.
    """
    spark = targets.sparkSession
    wanted = targets.agg(F.sum("target").alias("words"), F.count(F.lit(1)).alias("sources")).first()
    slots, cells = round((wanted.words or 0) / block), 4 * wanted.sources + 64
    # Large and small steps apart, so that points stay exact enough over any number of slots.
    large, small = (GOLDEN * step % 2**64 / 2**64 for step in (FAR, 1))
    point = (F.floor(F.col("id") / FAR) * F.lit(large) % 1 + F.col("id") % FAR * F.lit(small)) % 1
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    last = F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    spans = targets.where("high > low").select(
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("source").isNull().alias("no_source"),
        "low",
        "high",
        F.explode(F.sequence(F.floor(F.col("low") * cells), last)).alias("cell"),
    )
    filled = points.join(spans, "cell").where("point >= low and point < high").select("slot", "source", "no_source")
    stretch = F.floor(F.col("slot") / 65_536)
    ranked = dense_positions(filled, [F.col("slot")], [(stretch, True)], ["source", "no_source"])
    source = F.when(~F.col("no_source"), F.col("source"))
    return ranked.select("slot", source.alias("source"), (F.col("position") - 1).alias("turn"))


def lay_out(rows: DataFrame, bucket_rows: int = 10_000) -> DataFrame:
    """Add ``begin``: the words before each row in its source's shuffled order.

    Rows are ordered by ``draw``, a hash of what they hold, so the order is the same
    however the table is stored. They are summed up in buckets of bounded size,
    then the few sums of each source are added up.
    """
    buckets = max(1, -(-rows.count() // bucket_rows))
    spread = rows.withColumn("_bucket", F.pmod("draw", F.lit(buckets)))
    sums = spread.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("_source"),
        F.col("_bucket").alias("_in"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, -1)
    local = spread.withColumn("_local", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in"))
    begin = (F.col("_before") + F.col("_local")).alias("begin")
    return local.join(sums, same).select(*rows.columns, begin)


def mix(rows: DataFrame, block: int = BLOCK, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``source_size, target, taken`` to ``row, draw, doc_id, source, size`` rows.

    ``taken`` counts the words of the row in all blocks that the schedule takes,
    at most ``max_passes`` times each. Rows without words are never taken.
    """
    targets = stage(source_targets(rows, max_passes=max_passes), "targets")
    blocks = F.greatest(F.ceil(F.col("source_size") / block), F.lit(1)).alias("blocks")
    sources = targets.select(F.col("source").alias("_source"), "source_size", "target", blocks)
    here = F.col("source").eqNullSafe(F.col("_source"))

    used = schedule(targets, block).join(sources, here).where(F.col("turn") < max_passes * F.col("blocks"))
    used = used.groupBy("source", (F.col("turn") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times"))
    used = used.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "times")

    placed = lay_out(rows)
    end = F.col("begin") + F.col("size")
    parts = placed.where("size > 0").select(
        "row", "source", "begin", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))).alias("block"),
    )
    inside = F.least("end", (F.col("block") + 1) * block) - F.greatest("begin", F.col("block") * block)
    taken = (
        parts.join(used, here & (F.col("block") == F.col("_block")))
        .groupBy("row")
        .agg(F.sum(inside * F.col("times")).alias("taken"))
    )
    return (
        rows.join(sources.drop("blocks"), here)
        .join(taken, "row", "left")
        .select(*rows.columns, "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document; a null text has size 0.

    Texts are counted whole, however long. Repeated rows are mixed as documents of their own.
    """
    row, draw = F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("draw")
    rows = docs.select(row, draw, "doc_id", "source", word_count().alias("size"))
    return mix(stage(rows, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole number.

    All columns stay as they came; ``row`` as in ``common.numbered``.
    """
    tagged = numbered(docs, row)
    draw = F.xxhash64("doc.doc_id", "doc.text").alias("draw")
    rows = tagged.select("row", draw, "doc.doc_id", "doc.source", word_count("doc.text").alias("size"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mix(stage(rows, "sizes")).where("size > 0").select("row", times.alias("times")).where("times > 0")
    return tagged.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
