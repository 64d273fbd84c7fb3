"""Page filter by address: fixed rules, and a character model for what they leave open.

Two variable-order Markov models learn the characters of addresses that the
rules allow and block. An address without a rule is judged by the difference of
its log-likelihoods under both, divided by its length, against a bound
calibrated on rule-bound addresses that the models did not see.

The models are a table of character sequences that grows with the addresses.
Addresses are split into their sequences to be joined with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.hot_keys import join_by_hot_keys
from changeloom.session import fresh_path

#: (verdict, host and path prefix).
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

#: Characters in the longest context, plus the one that follows.
ORDER = 4
#: Occurrences that a context needs before its longer form is trusted.
SEEN = 8
SMOOTHING = 0.1
#: Characters that an address may hold, about; an unseen context leaves each as likely.
ALPHABET = 64
#: Parts of one that ratios are whole numbers of, so that sums do not depend on their order.
UNIT = 1_000_000
#: Share of known good addresses that the bound may lose.
LOSS = 0.02

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, whole, 1), _UPPER, _LOWER), F.regexp_extract(url, whole, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(url: Column) -> Column:
    """Each character with the ORDER - 1 before it."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.coalesce(url, F.lit("")))
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def learn_ratios(known: DataFrame) -> DataFrame:
    """Log-likelihood ratio of a character after its context: gram, ratio (in parts of UNIT).

    ``known`` has url and good. Contexts of every length up to ORDER - 1 are
    counted over all rows; those seen too rarely are left out, so that a
    shorter context decides.
    """
    grams = known.select("good", F.explode(_grams(F.col("url"))).alias("whole")).groupBy("whole").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    grams = grams.select("good", "bad", F.explode(_endings("whole")).alias("gram"))
    counts = grams.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    context = Window.partitionBy(F.length("gram"), F.left("gram", F.length("gram") - 1))
    part = lambda c: F.log((F.col(c) + SMOOTHING) / (F.sum(c).over(context) + SMOOTHING * ALPHABET))
    ratios = counts.select("gram", F.sum(F.col("good") + F.col("bad")).over(context).alias("seen"),
                           F.round((part("good") - part("bad")) * UNIT).cast("long").alias("ratio"))
    return ratios.where(F.col("seen") >= SEEN).select("gram", "ratio")


def _endings(gram: str) -> Column:
    """The last 1 to ORDER characters of a sequence."""
    return F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda k: F.right(gram, k))


def _key(url: Column) -> Column:
    """128 bits that stand for an address."""
    return F.struct(F.xxhash64(url).alias("a"), F.xxhash64(F.lit("url"), url).alias("b"))


def score(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio of the characters of each distinct url: key, score.

    The longest ending of a sequence that ``ratios`` has decides. Addresses
    without any such ending are left out.
    """
    urls = urls.select("url").where("url != ''").distinct()
    grams = urls.select(_key(F.col("url")).alias("key"), F.length("url").alias("size"),
                        F.explode(_grams(F.col("url"))).alias("whole"))
    wholes = grams.groupBy("whole").agg(F.count("*").alias("n"))
    endings = wholes.select("whole", "n", F.explode(_endings("whole")).alias("gram"))
    longest = endings.join(ratios, "gram").groupBy("whole").agg(
        F.max_by("ratio", F.length("gram")).alias("ratio"), F.first("n").alias("n"))
    return join_by_hot_keys(grams, longest, ["whole"], "key").groupBy("key").agg(
        (F.sum("ratio") / F.lit(float(UNIT)) / F.first("size")).alias("score"))


def filter_urls(pages: DataFrame, id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """One row per page: id, host, path, rule, verdict (``allow`` or ``block``) and score.

    A third of the rule-bound addresses, by hash, only calibrates the bound.
    Null and empty addresses score 0. Without known good addresses to
    calibrate on, only scores below 0 are blocked. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(id).alias(id), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("by", matching_rule(F.col("host"), F.col("path"), rules))
    known = judged.where(F.col("by").isNotNull()).select("url", (F.col("by.verdict") == "allow").alias("good"))
    apart = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    scores = score(judged, learn_ratios(known.where(~apart)))
    scored = judged.withColumn("apart", apart).withColumn("key", _key(F.col("url"))).join(scores, "key", "left")
    spark, written = pages.sparkSession, fresh_path(pages.sparkSession, "addresses")
    scored.select(id, "host", "path", "by", "apart", F.coalesce("score", F.lit(0.0)).alias("score")).write.parquet(written)
    scored = spark.read.parquet(written)
    held_out = scored.where(F.col("apart") & (F.col("by.verdict") == "allow"))
    least = held_out.agg(F.percentile_approx("score", LOSS, 1000)).first()[0]
    bound = F.lit(min(0.0, least) if least is not None else 0.0)
    return scored.select(id, "host", "path", "by.rule", F.coalesce(
        "by.verdict", F.when(F.col("score") < bound, "block").otherwise("allow")).alias("verdict"), "score")
