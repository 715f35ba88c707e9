"""Skill demand: rankings, co-occurrence and a weighted PageRank of skills.

Skill tokens are compared trimmed and lower-cased; empty tokens are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import clean_token, clean_tokens
from ..operators.merge import latest_rows_per_key
from ..operators.ranking import top_k_per_group
from ..session import materialize
from .backfill import Snapshot

DAMPING = 0.85


def skill_rows(processed_skills: DataFrame) -> DataFrame:
    """(job_id, skill) per processed skill row with a non-empty cleaned token."""
    return processed_skills.select("job_id", clean_token(F.col("skill")).alias("skill")).filter(F.col("skill") != "")


def top_skills(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` skills asked for by the most postings (ties by skill)."""
    rows = skill_rows(Snapshot(spark, root).processed("skills"))
    agg = rows.groupBy("skill").agg(
        F.countDistinct("job_id").cast("long").alias("jobs"), F.count(F.lit(1)).cast("long").alias("mentions")
    )
    top = agg.orderBy(F.col("jobs").desc(), F.col("skill").asc()).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("jobs").desc(), F.col("skill").asc())))
    return ranked.select("skill", "jobs", "mentions", F.col("rank").cast("int"))


def top_skills_per_title(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most demanded skills for each cleansed job title."""
    s = Snapshot(spark, root)
    titles = s.processed("jobs").select("job_id", "job_title").distinct()
    tokens = skill_rows(s.processed("skills")).distinct().withColumnRenamed("job_id", "_jid")
    pairs = titles.join(tokens, titles["job_id"] == tokens["_jid"], "inner")
    # Each job meets each of its titles and skills once, so rows are jobs and no ids need to be kept to count them.
    agg = pairs.groupBy("job_title", "skill").agg(F.count("*").alias("jobs"))
    ranked = top_k_per_group(agg, ["job_title"], [F.col("jobs").desc(), F.col("skill").asc()], k)
    return ranked.select("job_title", "skill", "jobs", F.col("rank").cast("int"))


def job_skill_sets(processed_skills: DataFrame) -> DataFrame:
    """Per non-NULL job id, its distinct cleaned tokens as a sorted array."""
    rows = skill_rows(processed_skills).filter(F.col("job_id").isNotNull())
    return rows.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))


def cooccurrence(processed_skills: DataFrame) -> DataFrame:
    """(skill_a, skill_b, jobs) for every pair of distinct tokens asked for together (skill_a < skill_b).

    Pairs come from each job's own token set, so the work per job is bounded
    by the size of its skill list; the pair counts are a partial aggregation.
    """
    sets = job_skill_sets(processed_skills)
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size("skills") - 1, F.lit(1))),
                    lambda i: F.transform(
                        F.slice("skills", i + 1, F.greatest(F.size("skills") - i, F.lit(0))),
                        lambda b: F.struct(F.element_at("skills", i).alias("skill_a"), b.alias("skill_b")),
                    ),
                )
            )
        ).alias("_p")
    ).select("_p.*")
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).cast("long").alias("jobs"))


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many postings ask for each pair of skills together."""
    return cooccurrence(Snapshot(spark, root).processed("skills"))


def next_ranks(shares: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """One step of the power iteration; the plan grows by one join."""
    given = shares.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
    return given.agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("_p"))).alias("r"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank on an undirected graph; nodes without edges spread their score evenly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``, ``w`` with both
    directions present. A node without edges has no in-links either, so all
    such nodes share one fixed score and their spread mass is a constant; only
    connected nodes iterate, and each of them has an in-link. Every
    ``check_every`` iterations the ranks are checkpointed and their L1 change
    since the last checkpoint is tested against ``tol``. The change shrinks by
    the damping factor each time, so the loop ends.
    """
    n = nodes.count()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("_W"))
    linked = materialize(nodes.join(out_w, "node", "inner").select("node"))
    k = n - linked.count()
    # Isolated score d solves d = (1 - damping) / n + damping * k * d / n.
    isolated = ((1.0 - damping) / n) / (1.0 - damping * k / n)
    base = (1.0 - damping) / n + damping * k * isolated / n
    norm = materialize(
        edges.join(out_w.withColumnRenamed("node", "src"), "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("_p"))
    )
    ranks = linked.select("node", F.lit(1.0 / n).alias("r"))
    while True:
        last = ranks
        for _ in range(check_every):
            ranks = next_ranks(norm, ranks, base, damping)
        ranks = materialize(ranks)
        change = ranks.join(last.withColumnRenamed("r", "_last"), "node").agg(F.sum(F.abs(F.col("r") - F.col("_last")))).first()[0]
        if (change or 0.0) < tol:
            break
    lonely = nodes.join(linked, "node", "left_anti").select("node", F.lit(isolated).alias("r"))
    return ranks.select("node", "r").unionByName(lonely)


def skill_rank(spark: SparkSession, root: str) -> DataFrame:
    """Skills ranked by weighted PageRank over the co-occurrence graph."""
    skills = Snapshot(spark, root).processed("skills")
    pairs = cooccurrence(skills)
    edges = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("jobs").cast("double").alias("w")).unionByName(
        pairs.select(F.col("skill_b").alias("src"), F.col("skill_a").alias("dst"), F.col("jobs").cast("double").alias("w"))
    )
    nodes = skill_rows(skills).select(F.col("skill").alias("node")).distinct()
    ranks = pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("skill"), F.col("r").alias("score"))


def skills_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per job, the distinct non-empty lower-cased tokens of its latest skill list, with occurrences."""
    feed = Snapshot(spark, root).feed("skill_feed")
    latest = latest_rows_per_key(feed, ["job_id"])
    tokens = latest.select("job_id", F.explode(clean_tokens(F.col("skills"))).alias("skill"))
    return tokens.groupBy("job_id", "skill").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
