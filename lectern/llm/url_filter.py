"""URL filter: host and path rules, and for all other URLs a character model learned from those that rules decide.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character its probability after the three before it.  Counts of
longer contexts are smoothed with those of shorter ones, so an unseen context
falls back by itself.  The verdict is the mean log-likelihood difference per
character against a threshold calibrated on URLs the models haven't seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import table_path
from lectern.sources.workdir import materialize

RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ORDER = 4
STRENGTH = 2.0  # how many observations the next shorter context counts for
CHARACTERS = 128.0
STEPS = 40  # thresholds tried per unit of mean log-likelihood difference
SALTS = 16
TASK_URLS = 20_000


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, UPPER.lower())


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def after_host(url: str) -> Column:
    """Everything that follows the host; else empty."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*(.*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")


def first_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _characters(urls: DataFrame) -> DataFrame:
    """A row per character of host and ``rest``: ``gram`` ends with it and has the characters before."""
    text = F.concat(F.repeat(F.lit("\t"), F.lit(ORDER - 1)), "host", "rest", F.lit("\n"))
    places = F.sequence(F.lit(1), F.length("host") + F.length("rest") + 1)
    return urls.withColumn("text", text).withColumn("at", F.explode(places)).withColumn(
        "gram", F.substr("text", F.col("at"), F.lit(ORDER))
    ).drop("text", "at")


def gram_scores(urls: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood difference of every gram in ``urls``, learned from rows that ``learn``."""
    grams = _characters(urls)
    accepted = F.sum((F.col("learn") & (F.col("verdict") == "allow")).cast("long"))
    rejected = F.sum((F.col("learn") & (F.col("verdict") == "block")).cast("long"))
    counts = materialize(grams.groupBy("gram").agg(F.coalesce(accepted, F.lit(0)).alias("a"), F.coalesce(rejected, F.lit(0)).alias("r")))
    scored = counts.select("gram", F.lit(1 / CHARACTERS).alias("pa"), F.lit(1 / CHARACTERS).alias("pr"))
    for order in range(1, ORDER + 1):
        tail = F.substr("gram", F.lit(ORDER - order + 1))
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.substr("tail", F.lit(1), F.lit(order - 1)).alias("context")
        totals = seen.groupBy(context).agg(F.sum("a").alias("ta"), F.sum("r").alias("tr"))
        scored = (
            scored.withColumns({"tail": tail, "context": F.substr("gram", F.lit(ORDER - order + 1), F.lit(order - 1))})
            .join(seen, "tail")
            .join(totals, "context")
            .select(
                "gram",
                ((F.col("a") + STRENGTH * F.col("pa")) / (F.col("ta") + STRENGTH)).alias("pa"),
                ((F.col("r") + STRENGTH * F.col("pr")) / (F.col("tr") + STRENGTH)).alias("pr"),
            )
        )
    return scored.select("gram", (F.log("pa") - F.log("pr")).alias("ratio"))


def best_threshold(scored: DataFrame) -> DataFrame:
    """One row, ``threshold``: best mean share of right verdicts over both kinds of unseen, rule-decided URLs."""
    step = F.least(F.greatest(F.floor(F.col("score") * STEPS), F.lit(-20 * STEPS)), F.lit(20 * STEPS))
    kinds = [F.sum((F.col("verdict") == v).cast("double")).alias(v) for v in ("allow", "block")]
    steps = scored.where(F.col("verdict").isNotNull() & ~F.col("learn")).groupBy(step.alias("step")).agg(*kinds)
    # At most 1601 steps, so one task may hold them all.
    listed = steps.agg(F.collect_list(F.struct("step", "allow", "block")).alias("steps"))

    def total(kind: str, wanted) -> Column:
        return F.aggregate(F.filter("steps", wanted), F.lit(0.0), lambda x, s: x + s[kind])

    def right(s: Column) -> Column:
        above = total("allow", lambda t: t["step"] >= s["step"]) / F.greatest(total("allow", lambda t: F.lit(True)), F.lit(1.0))
        below = total("block", lambda t: t["step"] < s["step"]) / F.greatest(total("block", lambda t: F.lit(True)), F.lit(1.0))
        lower = F.array_max(F.transform(F.filter("steps", lambda t: t["step"] < s["step"]), lambda t: t["step"] + 1))
        # Halfway between the scores on either side.
        return F.struct((above + below).alias("right"), ((s["step"] + F.coalesce(lower, s["step"])) / (2 * STEPS)).alias("threshold"))

    best = F.array_max(F.transform("steps", right))
    return listed.select(F.coalesce(best["threshold"], F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``rules`` are ``(allow or block, host/path)`` and hold for subdomains and
    longer paths; the longest that fits wins.  Half of the URLs they decide, by a
    hash of host and path, teach the models and the other half sets the threshold.
    The models read all that follows ``://``, the rules host and path.

    A null URL, or one without ``://``, has an empty host and path, which the
    model judges like any other.  Without decided URLs, or with one kind only,
    the threshold follows what there is and an empty table gives an empty result.
    """
    parts = pages.select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path"), after_host("url").alias("rest")
    )
    rule, verdict = first_rule(rules)
    learn = F.pmod(F.xxhash64("host", "path"), F.lit(2)) == 0
    urls = materialize(parts.withColumns({"rule": rule, "verdict": verdict, "learn": learn}))
    # One row per URL from here on: pages that share a URL share its score.
    distinct = urls.groupBy("host", "rest").agg(F.first("verdict").alias("verdict"), F.first("learn").alias("learn"))
    distinct = materialize(distinct.withColumn("key", F.xxhash64("host", "rest")))
    ratios = gram_scores(urls).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Spark sizes tasks by the short URLs, not by the characters they are spread into.
    spread = distinct.repartition(distinct.count() // TASK_URLS + 1, "key")
    salted = _characters(spread).withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int"))
    scores = salted.join(ratios, ["gram", "salt"]).groupBy("host", "rest").agg(F.avg("ratio").alias("score"))
    scored = materialize(distinct.join(scores, ["host", "rest"]))
    threshold = best_threshold(scored).first()["threshold"]
    judged = scored.select(
        "host", "rest", "score", F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("judged")
    )
    return urls.join(judged, ["host", "rest"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of ``pages`` may stay, by its URL."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
