"""Near-duplicate bodies by MinHash locality-sensitive hashing, verified exactly.

1. Identical bodies collapse to one representative per ``body_sha256``
   (pairs with equal hashes are excluded anyway), so a body repeated a
   million times is shingled once.
2. Each body's 5-word shingles are hashed; a signature of ``bands * rows``
   minimum hashes is taken with seeded ``xxhash64``, all JVM-side.
3. Bodies sharing any band are candidates (an equi-join on
   ``(band, band_hash)``); every candidate's Jaccard similarity is then
   computed exactly from the shingle sets, so no false pair survives.
   With 10 bands of 5 rows a pair at J = 0.9 is found with probability
   above 0.999 and at J = 0.8 above 0.98.
4. Verified hash pairs are expanded back to message pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators.reports import body_words

SHINGLE_WORDS = 5


def shingle_hashes(body_col: str = "body") -> F.Column:
    """Distinct 64-bit hashes of the body's runs of 5 consecutive words."""
    words = body_words(F.col(body_col))
    n = F.size(words) - SHINGLE_WORDS
    idx = F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    shingles = F.transform(idx, lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))
    return F.array_distinct(shingles)


def near_duplicate_bodies(emails: DataFrame, threshold: float = 0.8, bands: int = 10,
                          rows: int = 5) -> DataFrame:
    bodies = (emails.filter(F.col("body").isNotNull() & F.col("body_sha256").isNotNull())
              .groupBy("body_sha256").agg(F.first("body").alias("body")))
    # one row per (body, shingle); the signature is then a code-generated hash aggregate
    shingle_rows = bodies.select("body_sha256", F.explode(shingle_hashes()).alias("h"))
    k = bands * rows
    signed = shingle_rows.groupBy("body_sha256").agg(
        F.collect_set("h").alias("sh"),
        *[F.min(F.xxhash64(F.col("h"), F.lit(seed))).alias(f"m{seed}") for seed in range(k)])
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("bh"))
        for b in range(bands)])
    banded = signed.select("body_sha256", F.explode(band_keys).alias("k")).select(
        "body_sha256", F.col("k.band").alias("band"), F.col("k.bh").alias("bh"))
    a = banded.select(F.col("body_sha256").alias("ha"), "band", "bh")
    b = banded.select(F.col("body_sha256").alias("hb"), "band", "bh")
    candidates = a.join(b, ["band", "bh"]).filter(F.col("ha") < F.col("hb")).select("ha", "hb").distinct()
    sets = signed.select("body_sha256", "sh")
    scored = (candidates
              .join(sets.select(F.col("body_sha256").alias("ha"), F.col("sh").alias("sa")), "ha")
              .join(sets.select(F.col("body_sha256").alias("hb"), F.col("sh").alias("sb")), "hb")
              .select("ha", "hb",
                      (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
                      .alias("jaccard")))
    similar = scored.filter(F.col("jaccard") >= threshold)
    ea = emails.select(F.col("email_id").alias("ea"), F.col("body_sha256").alias("ha"))
    eb = emails.select(F.col("email_id").alias("eb"), F.col("body_sha256").alias("hb"))
    pairs = similar.join(ea, "ha").join(eb, "hb")
    return pairs.select(F.least("ea", "eb").alias("email_a"), F.greatest("ea", "eb").alias("email_b"),
                        "jaccard")
