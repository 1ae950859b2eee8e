"""Record linkage of persons: which addresses belong to one human.

Addresses are compared only where two things meet: a name in common (in either
order, or as an initial and last name) and a correspondent in common.  A pair's
evidence is added up: how well the names agree, whether both are at one domain
(a firm gives one person one address, so namesakes there are different people),
how much of their circle of correspondents they share, and how often both stand
in one message's recipients, as two people would.  Pairs with enough evidence,
and rows with the same address, are joined to identities.  An address that fits
two namesakes goes to the one it fits better.

Work grows with the pairs that share a name and a correspondent, never with all
pairs of a name.  Correspondents of many people count less than those of few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions import names as N
from mailframe.functions.addresses import domain_of
from mailframe.operators.graph import connected_components
from mailframe.operators.reports import RECIPIENT_TYPES, correspondence_edges
from mailframe.session import written

# Evidence for one human, in the manner of log odds
FULL_NAME, INITIAL_NAME, SAME_DOMAIN, WHOLE_CIRCLE, ALWAYS_TOGETHER = 4.0, 2.0, -4.0, 6.0, -6.0
ENOUGH = 5.0


def _stored(df: DataFrame) -> DataFrame:
    return written(df, "identities")


def _name_words(text: Column) -> Column:
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0), lambda w: F.length(w) > 1)


def name_keys(persons: DataFrame) -> DataFrame:
    """(person_id, key, full): what a person may be called; ``full`` for first and last name together.

    Names come from the display name, else from an address like first.last.  An
    address like flast is a key of its own and meets the initials of full names.
    """
    local = F.substring_index("email", "@", 1)
    shown, written = _name_words(N.without_dn(F.col("display_name"))), _name_words(local)
    words = F.when(F.size(shown) > 1, shown).when(F.size(written) > 1, written)
    rows = persons.select("person_id", F.array_sort(F.array_distinct(words)).alias("w"), F.lower(F.regexp_extract(local, r"^\p{L}{4,}(?=\d*$)", 0)).alias("short"))
    pair = F.size("w") == 2
    initials = F.when(pair, F.array(F.concat(F.substring(F.col("w")[0], 1, 1), F.col("w")[1]), F.concat(F.substring(F.col("w")[1], 1, 1), F.col("w")[0])))
    keys = F.concat(F.when(F.size("w") > 1, F.array(F.struct(F.array_join("w", " ").alias("key"), F.lit(True).alias("full")))).otherwise(F.array()),
                    F.transform(F.coalesce(initials, F.array().cast("array<string>")), lambda k: F.struct(k.alias("key"), F.lit(False).alias("full"))),
                    F.when(F.col("short") != "", F.array(F.struct(F.col("short").alias("key"), F.lit(False).alias("full")))).otherwise(F.array()))
    return rows.select("person_id", F.explode(F.array_distinct(keys)).alias("k")).select("person_id", "k.key", "k.full")


def pair_evidence(persons: DataFrame, emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """(a, b, score, common, apart) of all pairs a < b that share a name and a correspondent.

    ``common`` weighs the correspondents they share; ``apart`` tells that they are two people.
    """
    edges = correspondence_edges(emails, recipients).where("src != dst")
    circle = edges.select(F.col("src").alias("person_id"), F.col("dst").alias("contact")).unionByName(
        edges.select(F.col("dst").alias("person_id"), F.col("src").alias("contact"))).distinct()
    known = circle.groupBy("contact").agg((1 / F.log(1 + F.count(F.lit(1)))).alias("weight"))  # F.log(2) at least
    keys = name_keys(persons)
    # Names that only one person has can't lead to a pair
    shared = keys.groupBy("key").agg(F.min("person_id").alias("x"), F.max("person_id").alias("y")).where("x != y").select("key")
    named = _stored(keys.join(shared, "key"))
    circle = _stored(circle.join(named.select("person_id").distinct(), "person_id").join(known, "contact"))
    seen = named.join(circle, "person_id")
    left = seen.select(F.col("person_id").alias("a"), "key", "contact", "weight", F.col("full").alias("full_a"))
    right = seen.select(F.col("person_id").alias("b"), "key", "contact", F.col("full").alias("full_b"))
    met = left.join(right, ["key", "contact"]).where("a < b").groupBy("a", "b", "contact").agg(
        F.max(F.col("full_a") & F.col("full_b")).alias("full"), F.first("weight").alias("weight"))
    pairs = _stored(met.groupBy("a", "b").agg(F.max("full").alias("full"), F.sum("weight").alias("common")))

    whole = circle.groupBy("person_id").agg(F.sum("weight").alias("whole"))
    about = persons.select("person_id", domain_of(F.col("email")).alias("domain")).join(whole, "person_id")
    rows = pairs
    for side in ("a", "b"):
        rows = rows.join(about.select(F.col("person_id").alias(side), F.col("domain").alias(f"domain_{side}"), F.col("whole").alias(f"whole_{side}")), side)

    among = pairs.select(F.col("a").alias("person_id")).unionByName(pairs.select(F.col("b").alias("person_id"))).distinct()
    got = _stored(recipients.where(F.col("recipient_type").isin(*RECIPIENT_TYPES)).select("email_id", "person_id").distinct().join(among, "person_id"))
    together = (pairs.select("a", "b").join(got.withColumnRenamed("person_id", "a"), "a").join(got.withColumnRenamed("person_id", "b"), ["b", "email_id"])
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    number = got.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    rows = (rows.join(together, ["a", "b"], "left").join(number.select(F.col("person_id").alias("a"), F.col("n").alias("n_a")), "a", "left")
            .join(number.select(F.col("person_id").alias("b"), F.col("n").alias("n_b")), "b", "left"))
    least = F.greatest(F.lit(1), F.least(F.coalesce("n_a", F.lit(0)), F.coalesce("n_b", F.lit(0))))
    same_domain = F.coalesce(F.col("domain_a") == F.col("domain_b"), F.lit(False))
    beside = F.coalesce("together", F.lit(0)) / least
    score = (F.when(F.col("full"), FULL_NAME).otherwise(INITIAL_NAME) + F.when(same_domain, SAME_DOMAIN).otherwise(0.0)
             + WHOLE_CIRCLE * F.col("common") / F.least("whole_a", "whole_b") + ALWAYS_TOGETHER * beside)
    return rows.select("a", "b", score.alias("score"), "common", (same_domain | (beside >= 0.5)).alias("apart"))


def links(evidence: DataFrame, enough: float = ENOUGH) -> DataFrame:
    """(u, v): pairs with enough evidence, less those where one side fits a namesake of the other better."""
    both = evidence.select("a", "b", "score", "common", "apart").unionByName(
        evidence.select(F.col("b").alias("a"), F.col("a").alias("b"), "score", "common", "apart"))
    fit = F.struct("score", "common", (-F.col("b")).alias("first"))
    good = both.where((F.col("score") >= enough) & ~F.col("apart")).select("a", "b", fit.alias("fit"))
    rivals = both.where("apart").select(F.col("a").alias("b"), F.col("b").alias("rival"))
    better = good.select("a", F.col("b").alias("rival"), F.col("fit").alias("rival_fit"))
    lost = good.join(rivals, "b").join(better, ["a", "rival"]).where("rival_fit > fit").select("a", "b")
    lost = lost.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
    return good.where("a < b").select(F.col("a").alias("u"), F.col("b").alias("v")).join(lost, ["u", "v"], "left_anti")


def identities(persons: DataFrame, emails: DataFrame, recipients: DataFrame, enough: float = ENOUGH) -> DataFrame:
    """(person_id, identity_id, addresses): the smallest person_id of the same human, and how many rows they have."""
    address = persons.select("person_id", N.clean_email(F.col("email")).alias("email")).where("email is not null")
    same = address.join(address.groupBy("email").agg(F.min("person_id").alias("v")), "email").where("person_id != v").select(F.col("person_id").alias("u"), "v")
    linked = links(_stored(pair_evidence(persons, emails, recipients)), enough)
    groups = connected_components(same.unionByName(linked)).withColumnRenamed("node", "person_id")
    rows = persons.select("person_id").join(groups, "person_id", "left").select("person_id", F.coalesce("component", "person_id").alias("identity_id"))
    sizes = rows.groupBy("identity_id").agg(F.count(F.lit(1)).alias("addresses"))
    return rows.join(sizes, "identity_id").select("person_id", "identity_id", "addresses")
