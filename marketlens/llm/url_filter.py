"""Which web addresses to take into a corpus: rules where they decide, a character language model where they don't.

A rule names a host and the start of a path. It fits that host and its subdomains; of several rules that fit, the longest
decides. Addresses that rules decide also teach two models of characters, one of accepted and one of rejected addresses.
Each gives a character's probability after up to four others, smoothed with that after one fewer, and so on. The score of
an address is the difference of its log-likelihoods under both, divided by its number of characters. A fifth of the
addresses with a rule is kept back to place the threshold where both kinds err alike.

Contexts vary in length: strings too rare to have a ``SHARE`` of all are left out, and the longest one known decides. So
the model has at most ``ORDER / SHARE`` rows whatever the corpus, and is broadcast. Only built-in functions are used.

A null url, or one without ``://``, has an empty host and path and fits no rule. A null or empty url is accepted, and so is
everything without a rule as long as the rules decide addresses of one kind only. Rows are judged one by one, repeated ones
alike; very long addresses are read whole, and other columns of the pages don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.storage import write_once

ALLOW, BLOCK = "allow", "block"
ORDER = 5  # characters: the one judged and up to four before it
SHARE = 1 / (1 << 15)
PRIOR = 1.0  # characters' worth of belief in the next shorter context
PAD = "\u0002"  # stands before the first character


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z lower-cased, and the path of a url."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (host, path, verdict) rules that fits, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        within = (host == rule_host) | host.endswith(f".{rule_host}")
        entry = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(within & path.startswith(rule_path), entry).otherwise(found)
    return found


def _strings(url: Column) -> Column:
    """One string of ``ORDER`` characters for each character of a url: itself after those before it."""
    padded = F.concat(F.lit(PAD * (ORDER - 1)), url)
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def _last(string: Column, n: int) -> Column:
    return F.substring(string, ORDER - n + 1, n)


def character_model(urls: DataFrame) -> DataFrame:
    """Strings of one to ``ORDER`` characters (s) with their value, from urls with a boolean ``accepted``.

    The value is the log-ratio of the last character's probability after the others, in accepted over rejected urls.
    Only strings that make up a ``SHARE`` of all those of their length are kept, so the table has a limited size.
    """
    counts = [F.count_if(F.col("accepted") == kind).cast("double").alias(name) for name, kind in (("a", True), ("r", False))]
    whole = write_once(urls.select("accepted", F.explode(_strings(F.col("url"))).alias("s")).groupBy("s").agg(*counts), "strings")
    total = whole.agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
    model = None
    for n in range(1, ORDER + 1):
        strings = whole.groupBy(_last(F.col("s"), n).alias("s")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.substring("s", 1, n - 1).alias("context")
        contexts = strings.groupBy(context).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        strings = strings.select("*", context, F.substring("s", 2, n - 1).alias("rest")).join(contexts, "context")
        if n == 1:  # an unseen character counts like one of 256
            strings = strings.withColumns({"lower_a": F.lit(1 / 256), "lower_r": F.lit(1 / 256)})
        else:
            strings = strings.join(shorter.select(F.col("s").alias("rest"), F.col("p_a").alias("lower_a"), F.col("p_r").alias("lower_r")), "rest")
        smoothed = [((F.col(x) + PRIOR * F.col(f"lower_{x}")) / (F.col(f"all_{x}") + PRIOR)).alias(f"p_{x}") for x in "ar"]
        shorter = write_once(strings.select("s", (F.col("a") + F.col("r")).alias("seen"), *smoothed), "shares")
        frequent = F.col("seen") >= SHARE * total.select(F.col("all_a") + F.col("all_r")).scalar()
        kept = shorter.where(frequent).select("s", F.log(F.col("p_a") / F.col("p_r")).alias("value"))
        model = kept if model is None else model.union(kept)
    return write_once(model, "url-model")


def log_ratios(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Distinct urls with ``ratio``: how much likelier each character is on average among accepted ones, as a logarithm."""
    rows = urls.select("url").distinct().select("url", F.explode(_strings(F.col("url"))).alias("s"))
    for n in range(ORDER, 0, -1):
        known = F.broadcast(model.select(F.col("s").alias(f"s{n}"), F.col("value").alias(f"value{n}")))
        rows = rows.join(known, _last(F.col("s"), n) == F.col(f"s{n}"), "left")
    longest = F.coalesce(*(f"value{n}" for n in range(ORDER, 0, -1)), F.lit(0.0))
    return rows.groupBy("url").agg(F.avg(longest).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page's host, path, rule, verdict and, where no rule fits, score: above 0 for what is accepted."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("*", host.alias("host"), path.alias("path"))
    judged = write_once(urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)), "urls")

    known = judged.where("found IS NOT NULL").select("url", (F.col("found.verdict") == ALLOW).alias("accepted"))
    kept_back = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = character_model(known.where(~kept_back))
    ratios = write_once(log_ratios(judged.where(F.col("found").isNull() | kept_back), model), "url-ratios")

    tried = known.where(kept_back).distinct().join(ratios, "url")
    of_accepted, of_rejected = F.when(F.col("accepted"), F.col("ratio")), F.when(~F.col("accepted"), F.col("ratio"))
    both = tried.agg(
        F.avg(of_accepted).alias("mean_a"), F.stddev_pop(of_accepted).alias("spread_a"),
        F.avg(of_rejected).alias("mean_r"), F.stddev_pop(of_rejected).alias("spread_r"),
    )
    # As many spreads below the mean of the accepted as above that of the rejected.
    spreads = F.expr("spread_a + spread_r")
    between = F.expr("(mean_a * spread_r + mean_r * spread_a)") / spreads
    threshold = both.select(F.when(spreads > 0, between).otherwise(F.expr("(mean_a + mean_r) / 2")))

    scored = judged.join(ratios, "url", "left").withColumn("score", F.when(F.col("found").isNull(), F.col("ratio") - threshold.scalar()))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") < 0, BLOCK).otherwise(ALLOW))
    return scored.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
