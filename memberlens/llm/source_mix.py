"""Mixing of sources to target weights, in whole documents.

Every source gets a share of the mix by its weight. A document first gets the copies that all
documents of its source are sure of. What is left of the source's share is drawn by Pareto order
sampling: documents are ranked by random odds divided by their own odds of being drawn, and are
taken in that order until the share is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import scratch_path

_STEPS = 1 << 16  # parts that the ranking is cut into, to find the one where a share is full


def _stored(small: DataFrame) -> DataFrame:
    """The same rows read from files: Spark knows the size of those and can choose the join by it."""
    path = scratch_path(small.sparkSession, "source-mix")
    small.write.parquet(path)
    return small.sparkSession.read.parquet(path)


def share_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``target``: how much of the total ``source_size`` each source gets in the mix.

    ``sources`` has a ``weight`` above 0 and a ``source_size`` per source. A target stops at
    ``max_copies`` times the source's size, and what is over goes to the other sources by weight. So
    all sources below that limit end with the same target per weight.
    """
    limit = F.col("source_size") * float(max_copies)
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(per_weight) >= limit
        left = F.sum("source_size") - F.sum(F.when(above, limit).otherwise(0.0))
        now = sources.agg(F.count_if(above), left, F.sum(F.when(~above, F.col("weight").cast("double")))).head()
        if now[0] == full or not now[2]:
            break
        full, per_weight = now[0], now[1] / now[2]
    return sources.withColumn("target", F.when(above, limit).otherwise(F.col("weight") * F.lit(per_weight)))


def _draw_factors(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``_factor``: with a chance of ``_factor`` times its ``_preference``, 1 at most, per document,
    what is drawn of a source comes to its ``_rest`` on average."""
    alike = _stored(docs.groupBy("_source", "_preference").agg(F.sum("_size").cast("double").alias("_words")))
    sources, sure = sources.withColumn("_factor", F.lit(0.0)), -1
    certain = F.col("_factor") * F.col("_preference") >= 1
    while True:
        sums = alike.join(sources.select("_source", "_factor"), "_source").groupBy("_source").agg(
            F.count_if(certain).alias("_certain"),
            F.sum(F.when(certain, F.col("_words")).otherwise(0.0)).alias("_taken"),
            F.sum(F.when(certain, 0.0).otherwise(F.col("_words") * F.col("_preference"))).alias("_open"),
        )
        factor = F.when(F.col("_open") > 0, (F.col("_rest") - F.col("_taken")) / F.col("_open")).otherwise(F.col("_factor"))
        found = _stored(sources.join(sums, "_source").withColumn("_factor", F.greatest("_factor", factor)).drop("_taken", "_open"))
        now = found.agg(F.sum("_certain")).head()[0]
        sources = found.drop("_certain")
        if now == sure or now is None:
            return sources
        sure = now


def _full_shares(ranked: DataFrame, rests: DataFrame) -> DataFrame:
    """Per source, where in the ranking its ``_rest`` is full: documents of steps before ``_last`` are
    taken, and in that step those up to ``_cut``; one more, at ``_extra``, if that brings the source
    nearer to its share. A source without ``_last`` is taken whole."""
    so_far = Window.partitionBy("_source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = ranked.groupBy("_source", "_step").agg(F.sum("_size").alias("_words"))
    ends = steps.withColumn("_end", F.sum("_words").over(so_far.orderBy("_step"))).join(rests, "_source")
    last = _stored(ends.where("_end > _rest").groupBy("_source", "_rest").agg(F.min("_step").alias("_last"), F.min(F.col("_end") - F.col("_words")).alias("_before")))
    # Only the rows of one step per source are ordered one by one; equal ranks are taken together.
    ties = ranked.join(last, "_source").where("_step = _last").groupBy("_source", "_rank", "_before", "_rest").agg(F.sum("_size").alias("_words"))
    placed = ties.withColumn("_end", F.col("_before") + F.sum("_words").over(so_far.orderBy("_rank")))
    cut = placed.where("_end <= _rest").groupBy("_source").agg(F.max("_rank").alias("_cut"), F.max("_end").alias("_end"))
    gap = (F.col("_rest") - F.coalesce("_end", "_before")).alias("_gap")
    cut = _stored(last.join(cut, "_source", "left").select("_source", "_last", F.coalesce("_cut", F.lit(-1.0)).alias("_cut"), gap))
    off = F.abs(F.col("_size") - F.col("_gap"))
    nearest = ranked.join(cut, "_source").where(~_within("_last", "_cut") & (off < F.col("_gap"))).groupBy("_source").agg(F.min(F.struct(off, "_rank"))["_rank"].alias("_extra"))
    return _stored(cut.drop("_gap").join(nearest, "_source", "left"))


def _within(last: str, cut: str) -> Column:
    return F.col(last).isNull() | (F.col("_step") < F.col(last)) | ((F.col("_step") == F.col(last)) & (F.col("_rank") <= F.col(cut)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    source_col: str = "source",
    size_col: str = "size",
    row_col: str = "doc_id",
    preference: Column | None = None,
    max_copies: int = 3,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    ``weights`` has one row per value of ``source_col`` (null is a source too) and a ``weight``. The
    mix is as large as all ``docs``; each source's part of it comes as near to its target as whole
    documents allow. Within a source, ``preference`` (a number from 0, the same for all by default)
    makes documents more or less likely to be drawn. Draws go by ``row_col``, so the same rows
    always give the same mix, and rows that repeat it, their source and their size are drawn
    together. A row without a size counts as size 0, and such rows get no drawn copy.

    Returns the columns of ``docs`` and ``source_size``, ``target`` and ``copies``; columns of these
    names are replaced. ``docs`` is read several times, so a result of much work should be stored first.
    """
    docs = docs.drop("source_size", "target", "copies")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    wish = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    keyed = docs.select("*", F.struct(F.col(source_col).alias("s")).alias("_source"), size.alias("_size"), wish.alias("_preference"))
    shares = weights.select(F.struct(F.col(source_col).alias("s")).alias("_source"), "weight")
    sources = share_targets(_stored(keyed.groupBy("_source").agg(F.sum("_size").alias("source_size")).join(shares, "_source")), max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("_whole", whole).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    sources = _draw_factors(keyed, sources)

    chance = F.least(F.lit(1.0), F.col("_factor") * F.col("_preference"))
    # 53 bits of a hash as a number between 0 and 1, neither of them included
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(row_col), F.col("_source"), F.col("_size")), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) * (1 - F.col("_chance")) / F.col("_chance")
    ranked = keyed.join(sources, "_source").withColumn("_chance", chance).withColumn("_rank", F.when((F.col("_chance") > 0) & (F.col("_size") > 0), odds))
    ranked = ranked.withColumn("_rank", F.col("_rank") / (1 + F.col("_rank"))).withColumn("_step", F.floor(F.col("_rank") * _STEPS))
    full = _full_shares(ranked.where("_rank is not null").select("_source", "_size", "_rank", "_step"), sources.select("_source", "_rest"))
    drawn = F.col("_rank").isNotNull() & (_within("_last", "_cut") | F.coalesce(F.col("_rank") == F.col("_extra"), F.lit(False)))
    copies = (F.col("_whole") + drawn.cast("int")).cast("int").alias("copies")
    return ranked.join(full, "_source", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "source_size", "target", copies)
