"""Matching text across postings: duplicate and near-duplicate descriptions,
skill mentions, fuzzy title matching, employer clusters and reposts.

Nothing here compares every posting with every other one. Identical texts
meet through a hash of the text, near copies through MinHash bands, titles
through a length band, reposts through two-week buckets, and skill mentions
through the substrings between word boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clean_token, normalized_name
from ..operators.graph import connected_components, star_edges
from ..operators.ranking import top_k_per_group
from ..session import materialize
from .backfill import Snapshot


def _text_key(col: str) -> F.Column:
    """A 256-bit digest standing for the exact text (equal texts, equal digest)."""
    return F.sha2(F.col(col), 256)


# ---------------------------------------------------------------- identical descriptions


def duplicate_groups(descriptions: DataFrame) -> DataFrame:
    """(job_id, group_job_id, group_size) for texts shared by at least two distinct jobs."""
    rows = descriptions.filter(F.col("job_id").isNotNull() & (F.trim(F.col("description_text")) != ""))
    pairs = rows.select("job_id", _text_key("description_text").alias("_t")).distinct()
    groups = pairs.groupBy("_t").agg(F.min("job_id").alias("group_job_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.filter(F.col("group_size") >= 2)
    out = pairs.join(groups, "_t").groupBy("job_id", "group_job_id").agg(F.max("group_size").alias("group_size"))
    return out.select("job_id", "group_job_id", F.col("group_size").cast("long"))


def duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose cleansed descriptions are identical, grouped under the smallest job id."""
    return duplicate_groups(Snapshot(spark, root).processed("descriptions"))


# ---------------------------------------------------------------- near copies

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5
SIGNATURE_SIZE = BANDS * ROWS_PER_BAND
NEAR_COPY_SIMILARITY = 0.8
# Bins an empty bin may borrow from, in a fixed pseudo-random order per bin (same for every text).
_BORROW = np.random.default_rng(20240531).integers(0, SIGNATURE_SIZE, size=(SIGNATURE_SIZE, 256))


def words(text_col: str) -> F.Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"[\p{L}\p{N}]+"), 0)


def shingles(words_col: str) -> F.Column:
    """Distinct sets of five consecutive words (one shingle for 1-4 words, none for 0).

    ``words_col`` must name a column computed before an aggregation or
    shuffle: if the projection collapsed into this one, the lambda would
    evaluate the word split again for every window.
    """
    words = F.col(words_col)
    n = F.size(words)
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "),
    )
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(grams))


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64) applied element-wise; wraps modulo 2^64."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def one_permutation_signature(hashes: np.ndarray) -> np.ndarray:
    """A MinHash signature from one hash pass (one-permutation hashing with densification).

    Each shingle hash falls into one of ``SIGNATURE_SIZE`` bins and every bin
    keeps its minimum; an empty bin borrows the value of the first non-empty
    bin in its fixed borrowing order, salted with the bin number. Two texts
    agree in a bin with probability close to their Jaccard similarity, at the
    cost of one hash per shingle instead of one per shingle and bin.
    """
    size = np.uint64(SIGNATURE_SIZE)
    with np.errstate(over="ignore"):
        h = _mix(np.asarray(hashes, dtype=np.int64).astype(np.uint64))
        bins = (h % size).astype(np.int64)
        values = h // size
        sig = np.full(SIGNATURE_SIZE, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(sig, bins, values)
        empty = sig == np.iinfo(np.uint64).max
        if empty.any() and not empty.all():
            filled = ~empty[_BORROW]
            first = filled.argmax(axis=1)
            donor = _BORROW[np.arange(SIGNATURE_SIZE), first]
            salt = _mix(np.arange(SIGNATURE_SIZE, dtype=np.uint64))
            sig = np.where(empty, _mix(sig[donor] ^ salt), sig)
    return sig.astype(np.int64)


def run_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """One hash for each run of five words of a text (for 1-4 words, one for all of them), from the hashes of its words."""
    h = np.asarray(word_hashes, dtype=np.int64).astype(np.uint64)
    width = min(SHINGLE_WORDS, len(h))
    runs = np.zeros(len(h) - width + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            runs = _mix(runs ^ h[i : len(h) - width + 1 + i])
    return runs.astype(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def minhash_signature(word_hashes: pd.Series) -> pd.Series:
    """MinHash signature of each text's runs of five words, from the 64-bit hashes of its words in order."""
    return pd.Series([one_permutation_signature(run_hashes(h)) for h in word_hashes])


def near_duplicate_pairs(descriptions: DataFrame, threshold: float = NEAR_COPY_SIMILARITY) -> DataFrame:
    """(job_a, job_b, similarity) for postings whose descriptions share at least ``threshold`` of their shingles.

    Identical texts collapse to one text first. Distinct texts become
    candidates when all rows of at least one MinHash band agree (20 bands of 5
    rows find a 0.8-similar pair with probability above 0.999), and every
    candidate is verified with its exact Jaccard index.
    """
    rows = descriptions.filter("job_id IS NOT NULL").select("job_id", _text_key("description_text").alias("_t"), "description_text")
    # Read three times below: for the signatures, the jobs of a text, and the texts of the candidates.
    rows = materialize(rows)
    jobs_of_text = rows.select("_t", "job_id").distinct()
    worded = rows.filter(F.col("description_text").rlike(r"[\p{L}\p{N}]")).select("_t", "description_text")
    word_hashes = F.transform(words("description_text"), lambda w: F.xxhash64(w))
    signed = worded.dropDuplicates(["_t"]).select("_t", minhash_signature(word_hashes).alias("_sig"))
    bands = materialize(signed.select(
        "_t",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice("_sig", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)))
        ).alias("_band", "_bucket"),
    ))
    a = bands.select(F.col("_t").alias("_ta"), "_band", "_bucket")
    b = bands.select(F.col("_t").alias("_tb"), "_band", "_bucket")
    cands = materialize(a.join(b, ["_band", "_bucket"]).filter(F.col("_ta") < F.col("_tb")).select("_ta", "_tb").distinct())
    # Shingles are several times as large as their text, so only candidates get them again.
    compared = cands.select(F.explode(F.array("_ta", "_tb")).alias("_t")).distinct()
    # Words are split before the de-duplication, so the shingle lambda reads a
    # stored column instead of re-running the split for every window.
    split = worded.join(compared, "_t", "left_semi").select("_t", words("description_text").alias("_w"))
    texts = split.dropDuplicates(["_t"]).select("_t", shingles("_w").alias("_sh"))
    sa = texts.select(F.col("_t").alias("_ta"), F.col("_sh").alias("_sa"))
    sb = texts.select(F.col("_t").alias("_tb"), F.col("_sh").alias("_sb"))
    scored = cands.join(sa, "_ta").join(sb, "_tb").select("_ta", "_tb", F.size(F.array_intersect("_sa", "_sb")).alias("_both"), F.size("_sa").alias("_na"), F.size("_sb").alias("_nb"))
    scored = scored.select("_ta", "_tb", (F.col("_both") / (F.col("_na") + F.col("_nb") - F.col("_both"))).alias("similarity"))
    close = scored.filter(F.col("similarity") >= threshold)
    # Distinct texts that are near copies, plus each text with itself (identical descriptions).
    same = bands.filter("_band = 0").select(F.col("_t").alias("_ta"), F.col("_t").alias("_tb"), F.lit(1.0).alias("similarity"))
    text_pairs = close.unionByName(same)
    ja = jobs_of_text.select(F.col("_t").alias("_ta"), F.col("job_id").alias("_ja"))
    jb = jobs_of_text.select(F.col("_t").alias("_tb"), F.col("job_id").alias("_jb"))
    job_pairs = text_pairs.join(ja, "_ta").join(jb, "_tb").filter(F.col("_ja") != F.col("_jb"))
    job_pairs = job_pairs.select(
        F.least("_ja", "_jb").alias("job_a"), F.greatest("_ja", "_jb").alias("job_b"), "similarity"
    )
    return job_pairs.groupBy("job_a", "job_b").agg(F.max("similarity").alias("similarity"))


def near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of postings whose descriptions are near copies by five-word shingle overlap."""
    return near_duplicate_pairs(Snapshot(spark, root).processed("descriptions"))


# ---------------------------------------------------------------- skill mentions

def whole_word_substrings(text: Column, longest: Column) -> Column:
    """(begin, token) for each substring of ``text`` up to ``longest`` characters with no letter or digit beside it."""
    letter = F.transform(F.split(text, ""), lambda c: c.rlike("[\\p{L}\\p{N}]"))
    gaps = F.transform(letter, lambda inside, i: F.when(~inside, i))
    gaps = F.filter(gaps, lambda i: i.isNotNull())
    begins = F.concat(F.array(F.lit(0)), F.transform(gaps, lambda i: i + 1))
    ends = F.concat(gaps, F.array(F.length(text)))

    def from_here(begin: Column) -> Column:
        near = F.filter(ends, lambda end: (end > begin) & (end - begin <= longest))
        return F.transform(near, lambda end: F.struct(begin.alias("begin"), F.substring(text, begin + 1, end - begin).alias("skill")))

    return F.flatten(F.transform(begins, from_here))


def _without_overlaps(begins: Column, width: Column) -> Column:
    """How many of a token's occurrences remain when each must begin after the one before it ended."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("free"))

    def take(seen: Column, begin: Column) -> Column:
        fits = begin >= seen["free"]
        return F.struct(F.when(fits, seen["n"] + 1).otherwise(seen["n"]).alias("n"), F.when(fits, begin + width).otherwise(seen["free"]).alias("free"))

    return F.aggregate(F.array_sort(begins), start, take, lambda seen: seen["n"])


def skill_mentions(descriptions: DataFrame, skills: DataFrame) -> DataFrame:
    """(job_id, skill, mentions): known skill tokens found as whole words in each job's descriptions.

    Skill lists are split at blanks, so no token holds one: texts are cut at
    blanks too, and every distinct part is searched once, by joining its
    substrings between word boundaries to the vocabulary.
    """
    vocabulary = skills.select(clean_token(F.col("skill")).alias("skill")).filter("skill <> ''").distinct()
    texts = descriptions.filter("job_id is not null").select("job_id", F.explode(F.split(F.lower("description_text"), " ")).alias("part"))
    parts = texts.filter("part <> ''")
    longest = vocabulary.agg(F.max(F.length("skill"))).first()[0] or 0
    spots = parts.select("part").distinct().select("part", F.inline(whole_word_substrings(F.col("part"), F.lit(longest))))
    found = spots.join(vocabulary, "skill").groupBy("part", "skill").agg(F.collect_list("begin").alias("begins"))
    found = found.select("part", "skill", _without_overlaps(F.col("begins"), F.length("skill")).alias("n"))
    # Only the few parts with a skill are held in memory; the parts of all texts pass by them unsorted.
    return parts.join(found.hint("shuffle_hash"), "part").groupBy("job_id", "skill").agg(F.sum("n").cast("long").alias("mentions"))


def description_skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Which known skills each job description mentions, and how often."""
    s = Snapshot(spark, root)
    return skill_mentions(s.processed("descriptions"), s.processed("skills"))


# ---------------------------------------------------------------- fuzzy titles

MAX_TITLE_DISTANCE = 3


def nearest_canonical(titles: DataFrame, canonical: DataFrame, max_distance: int = MAX_TITLE_DISTANCE) -> DataFrame:
    """(job_title, canonical_title, distance, postings) for titles within ``max_distance`` edits of a canonical one.

    Two strings within k edits differ in length by at most k, so each
    canonical title is offered only to titles of nearby lengths (an equi-join
    on length) instead of to every title.
    """
    counts = titles.filter(F.col("job_title").isNotNull()).groupBy("job_title").agg(F.count(F.lit(1)).alias("postings"))
    counts = counts.withColumn("_low", F.lower("job_title")).withColumn("_len", F.length("_low"))
    canon = canonical.select(F.col("right").alias("canonical_title")).distinct()
    canon = canon.withColumn("_clow", F.lower("canonical_title")).withColumn(
        "_len", F.explode(F.sequence(F.length("_clow") - max_distance, F.length("_clow") + max_distance))
    )
    pairs = counts.join(canon, "_len")
    pairs = pairs.withColumn("distance", F.levenshtein("_low", "_clow")).filter(F.col("distance") <= max_distance)
    best = pairs.groupBy("job_title", "postings").agg(F.min(F.struct("distance", "canonical_title")).alias("_b"))
    return best.select(
        "job_title", F.col("_b.canonical_title").alias("canonical_title"), F.col("_b.distance").cast("int").alias("distance"),
        F.col("postings").cast("long"),
    )


def fuzzy_title_match(spark: SparkSession, root: str) -> DataFrame:
    """The nearest canonical title (edit distance <= 3) for each cleansed job title."""
    s = Snapshot(spark, root)
    return nearest_canonical(s.processed("jobs"), s.d.fixes)


# ---------------------------------------------------------------- employer clusters


def company_clusters(companies: DataFrame, jobs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """(company_id, cluster_id, cluster_size): ids linked by equal normalised names or shared descriptions."""
    nodes = companies.filter(F.col("company_id").isNotNull()).select(F.col("company_id").alias("node")).distinct()
    named = companies.filter(F.col("company_id").isNotNull()).select(
        F.col("company_id").alias("node"), normalized_name(F.col("company_name")).alias("_g")
    ).filter(F.col("_g").isNotNull() & (F.col("_g") != "")).distinct()
    texts = descriptions.filter(F.col("job_id").isNotNull() & (F.col("description_text") != "")).select(
        F.col("job_id").alias("_jid"), _text_key("description_text").alias("_g")
    ).distinct()
    paired = jobs.filter(F.col("job_id").isNotNull() & F.col("company_id").isNotNull()).select(
        F.col("job_id").alias("_jid"), F.col("company_id").alias("node")
    ).distinct()
    shared = texts.join(paired, "_jid").select("node", "_g").distinct().join(nodes, "node", "left_semi")
    edges = star_edges(named, "_g", "node").unionByName(star_edges(shared, "_g", "node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("company_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def company_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Company ids that are probably one employer, as connected components."""
    s = Snapshot(spark, root)
    return company_clusters(s.processed("companies"), s.processed("jobs"), s.processed("descriptions"))


# ---------------------------------------------------------------- reposts

REPOST_DAYS = 14


def reposts(jobs: DataFrame, window_days: int = REPOST_DAYS) -> DataFrame:
    """(job_id, post_date, original_job_id, gap_days) for postings repeating an earlier one.

    Only the two smallest job ids of each (company, title, location, date) can
    ever be an earliest original, so the candidates are cut to those before
    the (group, bucket) join; buckets of ``window_days + 1`` days mean a
    posting only meets candidates from its own and the previous bucket.
    """
    group = ["company_id", "job_title", "location_id"]
    rows = jobs.select("job_id", *group, F.to_date("post_date").alias("post_date")).dropna().distinct()
    width = window_days + 1
    rows = rows.withColumn("_day", F.datediff("post_date", F.lit("1970-01-01")))
    firsts = top_k_per_group(rows, [*group, "post_date"], [F.col("job_id").asc()], 2, rank_col="_r")
    cands = firsts.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("job_id").alias("_xid"),
        F.col("_day").alias("_xday"),
        F.explode(F.array(F.floor(F.col("_day") / width), F.floor(F.col("_day") / width) + 1)).alias("_bucket"),
    )
    ys = rows.withColumn("_bucket", F.floor(F.col("_day") / width))
    cond = [ys[g] == cands[f"_{g}"] for g in group] + [ys["_bucket"] == cands["_bucket"]]
    joined = ys.join(cands, cond).filter(
        (F.col("_xid") != F.col("job_id")) & (F.col("_day") - F.col("_xday")).between(0, window_days)
    )
    best = joined.groupBy("job_id", "post_date", "_day").agg(F.min(F.struct("_xday", "_xid")).alias("_x"))
    return best.select(
        "job_id", "post_date", F.col("_x._xid").alias("original_job_id"), (F.col("_day") - F.col("_x._xday")).cast("int").alias("gap_days")
    )


def repost_detection(spark: SparkSession, root: str) -> DataFrame:
    """Link each posting to the earlier posting it repeats (same company, title, location, within 14 days)."""
    return reposts(Snapshot(spark, root).processed("jobs"))
