"""The network of who contacts whom: replies, sought-after members and suggestions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.operators.ranking import row_index
from memberlens.session import checkpoint_dir
from memberlens.sources.tables import read_table


def _between_members(contacts: DataFrame) -> DataFrame:
    """Contacts between two known, different members."""
    return contacts.where("hp is not null and up is not null and hp != up")


# --- replies ---------------------------------------------------------------------------------


def contact_replies(contacts: DataFrame) -> DataFrame:
    """Per pair of members in contact: who began, when, and when the other first replied.

    At equal times the smaller id began. Each pair needs only the first contact in either
    direction, which one aggregate finds.
    """
    first = lambda sender: F.min(F.when(F.col("hp") == F.col(sender), F.col("contact_ts")))
    pairs = _between_members(contacts).withColumn("low", F.least("hp", "up")).withColumn("high", F.greatest("hp", "up"))
    both = pairs.groupBy("low", "high").agg(first("low").alias("by_low"), first("high").alias("by_high"))
    low_began = F.coalesce(F.col("by_low") <= F.col("by_high"), F.col("by_high").isNull())
    pick = lambda a, b: F.when(low_began, F.col(a)).otherwise(F.col(b))
    out = both.select(
        pick("low", "high").alias("starter"), pick("high", "low").alias("receiver"),
        pick("by_low", "by_high").alias("started_at"), pick("by_high", "by_low").alias("replied_at"),
    )
    return out.withColumn("reply_seconds", (F.unix_micros("replied_at") - F.unix_micros("started_at")) / 1_000_000)


def contact_replies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who answers whom, and how fast."""
    return contact_replies(read_table(spark, tables_dir, "contacts"))


CONTACT_REPLIES_SQL = """
WITH c AS (SELECT hp, up, min(contact_ts) AS ts FROM contacts WHERE hp != up GROUP BY hp, up)
SELECT a.hp AS starter, a.up AS receiver, a.ts AS started_at, b.ts AS replied_at, (epoch_us(b.ts) - epoch_us(a.ts)) / 1000000.0 AS reply_seconds
FROM c a LEFT JOIN c b ON b.hp = a.up AND b.up = a.hp
WHERE b.ts IS NULL OR a.ts < b.ts OR (a.ts = b.ts AND a.hp < a.up)
"""


# --- rank ------------------------------------------------------------------------------------


def received_scores(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """What every member gets when each ``pnum`` of ``scores`` shares its score among its ``pairs``.

    With ``pairs`` kept by ``hp`` and ``scores`` by ``pnum``, in equally many partitions, only these
    sums are shuffled, and not the pairs.
    """
    given = scores.where("links > 0").select(F.col("pnum").alias("hp"), (F.col("score") / F.col("links")).alias("given"))
    return pairs.join(given, "hp").groupBy(F.col("up").alias("pnum")).agg(F.sum("given").alias("received"))


def member_rank(contacts: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Members by how sought after they are: PageRank over the distinct links from ``hp`` to ``up``.

    ``score`` sums to 1 over all members who sent or received a contact; members who sent none
    share their score among all. Iterates until no score changes by more than ``tolerance`` of
    itself. Links are placed by sender once and stay there, so each pass shuffles only what members
    receive, summed beforehand. Every fifth pass is pinned by a reliable checkpoint.
    """
    spark = contacts.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = _between_members(contacts).select("hp", "up").distinct().repartition(parts, "hp").sortWithinPartitions("hp").persist()
    ends = pairs.select(F.col("hp").alias("pnum"), F.lit(1).alias("sent"), F.lit(0).alias("got")).union(pairs.select("up", F.lit(0), F.lit(1)))
    counted = ends.groupBy("pnum").agg(F.sum("sent").alias("links"), F.sum("got").alias("senders"))
    members = counted.repartition(parts, "pnum").sortWithinPartitions("pnum").persist()
    size = members.count()
    scores = members.withColumn("score", F.lit(1.0 / max(1, size)))
    idle = members.where("links = 0").count() / max(1, size)
    turn = 0
    while size:
        turn += 1
        score = F.lit((1 - damping + damping * idle) / size) + damping * F.coalesce("received", F.lit(0.0))
        before, scores = scores, members.join(received_scores(pairs, scores), "pnum", "left").select("pnum", "links", "senders", score.alias("score"))
        if turn % 5 == 0:
            scores = scores.checkpoint().repartition(parts, "pnum").sortWithinPartitions("pnum")
        scores = scores.persist()
        state = scores.join(before.select("pnum", F.col("score").alias("before")), "pnum").agg(
            F.max(F.abs(F.col("score") / F.col("before") - 1)).alias("change"), F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("score"))), F.lit(0.0)).alias("idle")
        ).head()
        before.unpersist()
        idle = state["idle"]
        if state["change"] <= tolerance:
            break
    found = scores.select("pnum", "senders", "score").checkpoint()
    for kept in (scores, members, pairs):
        kept.unpersist()
    return found


def member_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members ranked by how sought after they are."""
    return member_rank(read_table(spark, tables_dir, "contacts"))


# --- suggestions -----------------------------------------------------------------------------


@dataclass
class ContactSuggestions:
    """Suggestions ``(hp, rank, up, score)`` and the share of held back contacts that they hit."""

    rows: DataFrame
    hit_rate: float


def _first_new(ranked: DataFrame, pairs: DataFrame, senders: DataFrame, k: int) -> DataFrame:
    """For each of ``senders`` the ``k`` first of its group's ``ranked`` candidates that are neither
    the sender nor among its ``pairs``.

    A sender with c contacts among its group's first n candidates finds k others within the first
    c + k + 1, so the candidates looked at grow with the contacts and not with senders times members.
    """
    met = pairs.join(senders, "hp").join(ranked.drop("score"), ["taste", "up"]).select("hp", "place")
    bound = met.groupBy("hp").agg(F.count(F.lit(1)).alias("_met"))
    near = met.join(bound, "hp").where(F.col("place") <= F.col("_met") + k + 1).groupBy("hp").agg(F.count(F.lit(1)).alias("_near"))
    offered = senders.join(near, "hp", "left").withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_near", F.lit(0)) + k + 1)))
    new = offered.join(met, ["hp", "place"], "left_anti").join(ranked, ["taste", "place"]).where("hp != up")
    rank = F.row_number().over(Window.partitionBy("hp").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("hp", "rank", "up", "score")


def _group_appeal(pairs: DataFrame, senders: DataFrame, candidates: DataFrame, tastes: int) -> DataFrame:
    """``(taste, up, score)``: how likely a contact of each group goes to each candidate.

    The score is the candidate's share of the group's contacts, drawn towards its share of all
    contacts. How far is decided by the contacts set aside for ``tuning``: the strength under
    which they are likeliest is taken. So groups only matter as far as their tastes really differ.
    """
    weight = lambda use: F.coalesce(F.sum(F.when(F.col("use") == use, F.col("times"))), F.lit(0))
    own = pairs.join(senders, "hp").groupBy("taste", "up").agg(weight("learning").alias("learned"), weight("tuning").alias("tuned"))
    overall = own.groupBy("up").agg(F.sum("learned").alias("all_learned"), F.sum("tuned").alias("all_tuned"))
    every = candidates.join(overall, "up", "left").withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))))
    counts = every.join(own, ["taste", "up"], "left").na.fill(0).checkpoint()
    names = ["learned", "tuned", "all_learned", "all_tuned"]
    totals = counts.groupBy("taste").agg(F.count(F.lit(1)).alias("candidates"), *[F.sum(n).alias(f"sum_{n}") for n in names])
    table = counts.join(F.broadcast(totals), "taste")  # one row per group

    def share(strength, *parts):
        total = lambda prefix: sum(F.col(prefix + p) for p in parts)
        of_all = (total("all_") + 1) / (total("sum_all_") + F.col("candidates"))
        return (total("") + strength * of_all) / (total("sum_") + strength)

    strengths = [10.0**e for e in range(1, 10)]
    fits = table.agg(*[F.sum(F.col("tuned") * F.ln(share(x, "learned"))) for x in strengths]).head()
    best = max(range(len(strengths)), key=lambda i: fits[i] or 0.0)
    return table.select("taste", "up", share(strengths[best], "learned", "tuned").alias("score"))


def contact_suggestions(contacts: DataFrame, k: int = 10, tastes: int = 20, held_back: float = 0.1, seed: int = 5) -> ContactSuggestions:
    """Up to ``k`` members that each sender has not contacted yet, best first.

    A factor model learns from all senders together who appeals to whom, repeated contacts
    weighing more. Senders with similar factors form ``tastes`` groups (fewer where there aren't ten
    different senders for each), and candidates are ranked once per group by how likely the group's contacts go to them. Two shares of the pairs, each
    ``held_back``, are kept from the factor model. One tunes how much the groups count; the hit
    rate is the part of the other found among the suggestions made without it. Senders of whom
    the factor model knows no pair belong to the first group.
    """
    spark = contacts.sparkSession
    checkpoint_dir(spark)
    counted = _between_members(contacts).groupBy("hp", "up").agg(F.count(F.lit(1)).alias("times"))
    part = F.pmod(F.xxhash64("hp", "up", F.lit(seed)), F.lit(10_000)) / 10_000
    use = F.when(part < held_back, "testing").when(part < 2 * held_back, "tuning").otherwise("learning")
    pairs = counted.withColumn("use", use).checkpoint()
    senders, candidates = pairs.select("hp").distinct(), pairs.select("up").distinct()
    # The factor model takes ids in the range of an int.
    number = row_index(senders.union(candidates).toDF("pnum").distinct(), ["pnum"], "id").withColumn("id", F.col("id").cast("int")).checkpoint()
    named = lambda df, col, out: df.join(number.toDF(col, out), col)
    learned = named(named(pairs.where("use = 'learning'"), "hp", "hp_id"), "up", "up_id")
    taste = F.lit(0)
    if not learned.isEmpty():
        model = ALS(rank=8, maxIter=5, implicitPrefs=True, regParam=0.05, seed=seed, userCol="hp_id", itemCol="up_id", ratingCol="times").fit(learned)
        points = named(senders, "hp", "id").join(model.userFactors, "id").select("hp", array_to_vector("features").alias("features"))
        enough = points.select("features").distinct().limit(10 * tastes).count() // 10
        if enough > 1:
            groups = KMeans(k=enough, seed=seed, maxIter=10).fit(points)
            senders = senders.join(groups.transform(points).select("hp", "prediction"), "hp", "left")
            taste = F.coalesce("prediction", taste)
    senders = senders.select("hp", taste.alias("taste")).checkpoint()

    placed = row_index(_group_appeal(pairs, senders, candidates, tastes), ["taste", F.desc("score"), "up"], "_position")
    count = candidates.count()
    ranked = placed.select("taste", "up", "score", (F.col("_position") % count + 1).alias("place")).checkpoint()

    hidden = pairs.where("use = 'testing'")
    tried = _first_new(ranked, pairs.where("use != 'testing'"), senders, k)
    hits = hidden.join(tried, ["hp", "up"], "left_semi").count()
    return ContactSuggestions(_first_new(ranked, pairs, senders, k), hits / max(1, hidden.count()))


def contact_suggestions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten members for every sender to contact next."""
    return contact_suggestions(read_table(spark, tables_dir, "contacts")).rows
