"""Quality rules: counts on every document, and outliers among them by language and source.

A document fails at once if it has few words or mostly repeats itself.  Of the
rest, four figures (mean word length; symbols, repeated lines and repeated
words by length) form a vector.  For each language and source the minimum
covariance determinant gives a centre and a spread that outliers don't move:
the three quarters of documents nearest to the last estimate make the next
one, until no determinant falls any more.  Documents far from the centre, by
the Mahalanobis distance, are rejected.

Texts that are NULL or have no words have zero in every count and fail.  NULL
languages and sources are groups of their own.  Each group's estimate is drawn towards that of
all documents, the less the larger the group is.  Vectors are whole numbers, and their sums exact, so that reruns
agree whatever the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.shared import WHITE, cut, let, words

SYMBOLS = "[^#*$%&|<>]+"  # everything but the counted characters
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

UNIT = 1000  # vectors are kept in thousandths
#: Least standard deviation of each figure: groups without any symbols, say, must not reject the first one.
LEAST_SPREAD = (0.08, 0.04, 0.06, 0.08)
FIGURES = len(LEAST_SPREAD)
CORE_SHARE = 0.75
MEDIAN_CHI2 = 3.357  # of a chi-squared variable with four degrees of freedom
MAX_DISTANCE2 = 80.0
PRIOR = 50  # all documents count as so many members of each group
FEW_GROUPS = 20_000  # rows of about 250 bytes


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that a text has twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def found_twice(ranked: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["h"] == F.get(ranked, i)["h"], F.lit(False))
        twice = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def of_windows(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, found_twice))

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(windows, of_windows))


def counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text, as a struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again")))
    return let(of_words, lambda w: F.struct(
        w["n"].cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, WHITE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        w["again"].cast("long").alias("n_repeat_words")))


def base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def vector(c: Column) -> list[Column]:
    """The four figures, in thousandths."""
    n = F.greatest(c["n_words"], F.lit(1))
    figures = [F.log(F.greatest(c["word_chars"], F.lit(1)) / n), F.sqrt(c["n_symbols"] / n),
               F.sqrt(c["n_dup_lines"] / n), F.sqrt(c["n_repeat_words"] / n)]
    return [F.round(x * UNIT).cast("long") for x in figures]


def group_key(lang: Column, source: Column) -> Column:
    def known(c: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-"))
    return F.concat(known(lang), F.lit("\n"), known(source))


def distance2(x: list[Column], centre: list[Column], root: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's Cholesky root."""
    solved: list[Column] = []
    for i in range(FIGURES):
        rest = x[i] - centre[i]
        for j in range(i):
            rest = rest - root[i, j] * solved[j]
        solved.append(rest / root[i, i])
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, Cholesky root and log determinant of each group's vectors."""
    pairs = [(i, j) for i in range(FIGURES) for j in range(i + 1)]
    exact = "decimal(20,0)"
    sums = core.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f"x{i}").cast(exact)).cast("double").alias(f"s{i}") for i in range(FIGURES)],
        *[F.sum((F.col(f"x{i}") * F.col(f"x{j}")).cast(exact)).cast("double").alias(f"p{i}{j}") for i, j in pairs])
    return _with_root(sums.select("g", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(FIGURES)], *[
        (F.col(f"p{i}{j}") / F.col("n") - F.col(f"s{i}") / F.col("n") * F.col(f"s{j}") / F.col("n")
         + (F.lit((LEAST_SPREAD[i] * UNIT) ** 2) if i == j else F.lit(0.0))).alias(f"c{i}{j}") for i, j in pairs]))


def _with_root(out: DataFrame, *more: str) -> DataFrame:
    """Replace covariances c00..c33 by their Cholesky root and its log determinant; ``more`` columns stay."""
    pairs = [(i, j) for i in range(FIGURES) for j in range(i + 1)]
    for i, j in pairs:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    spread = sum((F.log(f"l{i}{i}") for i in range(1, FIGURES)), F.log("l00"))
    return out.select("g", *[f"m{i}" for i in range(FIGURES)], *[f"l{i}{j}" for i, j in pairs], spread.alias("spread"), *more)


def _distance(x: list[Column] | None = None) -> Column:
    root = {(i, j): F.col(f"l{i}{j}") for i in range(FIGURES) for j in range(i + 1)}
    return distance2(x or [F.col(f"x{i}") for i in range(FIGURES)], [F.col(f"m{i}") for i in range(FIGURES)], root)


def _joined(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """Rows beside what is known of their group; sent to all tasks if groups are few, so that no group is one task's work."""
    return rows.join(F.broadcast(groups) if few else groups, "g")


def _nearest(vectors: DataFrame, distance: Column, share: float, few: bool) -> DataFrame:
    """The vectors of each group up to the given share of them, nearest first; ties all count.

    Distances are ranked in steps of a thousandth of their logarithm, so a
    group has a bounded number of different ones.
    """
    ranked = vectors.withColumn("step", F.floor(F.log1p(distance) * 1000))
    limits = ranked.groupBy("g").agg(F.ceil(F.percentile("step", F.lit(share))).alias("limit"))
    return _joined(ranked, limits, few).where(F.col("step") <= F.col("limit"))


def fit(vectors: DataFrame, few: bool) -> DataFrame:
    """Robust centre and spread of each group ``g`` of ``vectors`` (g, x0..x3); ``few`` says that groups may be broadcast."""
    names = [f"x{i}" for i in range(FIGURES)]
    medians = vectors.groupBy("g").agg(*[F.percentile(x, F.lit(0.5)).alias(f"m{i}") for i, x in enumerate(names)])
    first = sum((((F.col(f"x{i}") - F.col(f"m{i}")) / (LEAST_SPREAD[i] * UNIT)) ** 2 for i in range(1, FIGURES)),
                ((F.col("x0") - F.col("m0")) / (LEAST_SPREAD[0] * UNIT)) ** 2)
    now = cut(_estimate(_nearest(_joined(vectors, medians, few), first, CORE_SHARE, few)))
    while True:
        # A step is kept where the determinant falls; each group can fall only so often.
        step = _estimate(_nearest(_joined(vectors, now, few), _distance(), CORE_SHARE, few))
        old = now.select("g", F.struct(*now.columns).alias("old"))
        better = F.col("new.spread") < F.col("old.spread") - 0.001
        both = cut(step.select("g", F.struct(*step.columns).alias("new")).join(old, "g")
                   .select(better.alias("better"), F.when(better, F.col("new")).otherwise(F.col("old")).alias("kept")))
        now = both.select("kept.*")
        if not both.where("better").limit(1).count():
            break
    far = _joined(vectors, now, few).withColumn("step", F.floor(F.log1p(_distance()) * 1000))
    scale = far.groupBy("g").agg((F.expm1(F.percentile("step", F.lit(0.5)) / 1000) / MEDIAN_CHI2).alias("scale"))
    return now.join(scale, "g").withColumn("scale", F.greatest("scale", F.lit(1.0)))


def _drawn_together(groups: DataFrame) -> DataFrame:
    """Each group's estimate mixed with that of the group '' of all documents, by their numbers of documents.

    The mixture's covariance includes how far apart the two centres are.
    """
    names = [c for c in groups.columns if c[0] in "ml"] + ["scale"]
    every = groups.where("g = ''").select(F.struct(*names).alias("every")).scalar()
    rows = groups.where("g != ''").withColumn("every", every).withColumn("w", F.col("n") / (F.col("n") + PRIOR))

    def mixed(own: Column, other: Column) -> Column:
        return F.col("w") * own + (1 - F.col("w")) * other

    def covariance(i: int, j: int) -> Column:
        own, other = (sum((c(f"l{i}{k}") * c(f"l{j}{k}") for k in range(j + 1)), F.lit(0.0)) for c in (F.col, lambda x: F.col("every")[x]))
        apart = [F.col(f"m{a}") - F.col("every")[f"m{a}"] for a in (i, j)]
        return mixed(own, other) + F.col("w") * (1 - F.col("w")) * apart[0] * apart[1]
    return _with_root(rows.select(
        "g", F.exp(mixed(F.log("scale"), F.log(F.col("every")["scale"]))).alias("scale"),
        *[mixed(F.col(f"m{i}"), F.col("every")[f"m{i}"]).alias(f"m{i}") for i in range(FIGURES)],
        *[covariance(i, j).alias(f"c{i}{j}") for i in range(FIGURES) for j in range(i + 1)]), "scale")


def learn(measured: DataFrame) -> DataFrame:
    """Limits for ``judge`` from (lang, source, c): each group's ``own`` name and its centre and spread."""
    own = group_key(F.col("lang"), F.col("source"))
    vectors = measured.where(~base_failed(F.col("c"))).select(
        F.explode(F.array(own, F.lit(""))).alias("g"), *[x.alias(f"x{i}") for i, x in enumerate(vector(F.col("c")))])
    sizes = cut(vectors.groupBy("g").agg(F.count(F.lit(1)).alias("n")))
    few = sizes.count() <= FEW_GROUPS
    return cut(_drawn_together(cut(fit(vectors, few).join(sizes, "g"))).withColumnRenamed("g", "own"))


def _with_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each group's limits; they are few, and sent to all tasks only if they are."""
    rows = rows.withColumn("own", group_key(F.col("lang"), F.col("source")))
    return rows.join(F.broadcast(limits) if limits.count() <= FEW_GROUPS else limits, "own", "left")


def verdict(c: Column) -> Column:
    """Whether a document with counts ``c`` passes, beside its group's limits."""
    far = _distance(vector(c)) / F.col("scale")
    return ~base_failed(c) & F.coalesce(far <= MAX_DISTANCE2, F.lit(True))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` and ``distance2`` to rows with lang, source and counts ``c``."""
    far = (_distance(vector(F.col("c"))) / F.col("scale")).alias("distance2")
    return _with_limits(measured, limits).select(*measured.columns, far, verdict(F.col("c")).alias("kept"))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, c) of every document, written once and read from then on."""
    return cut(docs.select("doc_id", "lang", "source", counts(docs["text"]).alias("c")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Counts are worked out again on the way through rather than joined on the
    document id, which may repeat; no text is shuffled.
    """
    limits = learn(measure(docs))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["lang"].alias("lang"), docs["source"].alias("source"))
    return _with_limits(rows, limits).where(let(counts(F.col("doc.text")), verdict)).select("doc.*")
