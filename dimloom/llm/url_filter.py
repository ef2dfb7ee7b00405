"""Judging URLs by host rules and, where none fits, by character language models.

Two Markov models, one of accepted and one of rejected URLs, give the chance of
each character after those before it.  Their order varies: a context that was
never seen leaves the chance to the next shorter one, and rarely seen ones lean
on it.  A URL's score is the mean log ratio of both models over its characters,
and the limit between accepted and rejected is set on URLs that trained neither.

The models are tables of counts over all URLs, joined to the URLs to be judged,
so they can grow with the crawl.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from dimloom.llm.tables import saved

#: One in so many of the URLs that a rule decides sets the limit instead of training the models.
CALIBRATION = 10
#: Scores are compared in steps of 1/100 up to this size when the limit is set.
_WIDEST = 10
_BEFORE, _AFTER = "\x02", "\x03"


class Rule(NamedTuple):
    """Accept (``allow``) or reject a host with all its subdomains, for paths that start with ``path``."""

    allow: bool
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(url: Column, order: int) -> Column:
    """Each character of ``url`` and its end, with the ``order`` characters before it."""
    framed = F.concat(F.lit(_BEFORE * order), url, F.lit(_AFTER))
    return F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{order + 1}}}))"), F.lit(1))


def log_ratios(grams: DataFrame, order: int) -> DataFrame:
    """gram and ``ratio``, the log of how much likelier its last character is among accepted than among rejected URLs.

    ``grams`` holds each distinct run of ``order`` + 1 characters with its number
    of places in ``accepted`` and in ``rejected`` URLs, which can be 0.
    """
    classes = ("accepted", "rejected")
    shorter = None
    for length in range(1, order + 2):
        counts = grams.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        context = F.substring("gram", 1, length - 1)
        after = counts.groupBy(context.alias("context")).agg(
            *[F.sum(c).alias(f"{c}_all") for c in classes], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes])
        rows = counts.join(after, context == F.col("context"))
        if shorter is None:
            rows = rows.withColumns({f"{c}_less": F.lit(1 / 256) for c in classes})
        else:
            rows = rows.join(shorter, F.right("gram", F.lit(length - 1)) == F.col("shorter"))
        # A context leans on the shorter one as much as the variety of what followed it.
        chances = [F.when(F.col(f"{c}_all") == 0, F.col(f"{c}_less")).otherwise(
            (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_less")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).alias(f"{c}_less") for c in classes]
        shorter = rows.select(F.col("gram").alias("shorter"), *chances)
    return shorter.select(F.col("shorter").alias("gram"), (F.ln("accepted_less") - F.ln("rejected_less")).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score from which URLs are accepted, so that as large a share of either kind as possible is judged right."""
    step = F.round(F.greatest(F.lit(-_WIDEST), F.least(F.lit(_WIDEST), F.col("score"))) * 100).cast("int")
    # One row for each step of the score, however many URLs there are.
    steps = scored.groupBy(step.alias("step")).agg(F.count_if("allow").alias("accepted"), F.count_if(~F.col("allow")).alias("rejected")).collect()
    accepted, rejected = sum(s.accepted for s in steps), sum(s.rejected for s in steps)
    if not accepted or not rejected:
        return 0.0
    best, limit, right = -1.0, 0, float(accepted) / accepted
    for s in sorted(steps, key=lambda s: s.step):
        if right > best:
            best, limit = right, s.step
        right += s.rejected / rejected - s.accepted / accepted
    return (limit - 0.5) / 100


def judge_urls(pages: DataFrame, rules: list[Rule], order: int = 4) -> DataFrame:
    """page_id, host, path, rule, score and verdict of every row of ``pages`` (page_id, url).

    The longest fitting rule decides (``rule`` shows its host and path), else
    the models, which learn from all URLs that a rule decides.  A null url is
    judged like an empty one; repeated rows and rows without page_id each get a
    verdict.  Without rules of both kinds everything else is allowed.  Other
    columns are ignored.
    """
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    host, path = F.col("host"), F.col("path")

    def decided(value: str) -> Column:
        chosen = F.lit(None)
        for rule in reversed(by_length):
            chosen = F.when(rule.fits(host, path), F.lit(rule.host + rule.path if value == "rule" else rule.allow)).otherwise(chosen)
        return chosen

    pages = (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
             .withColumns({"rule": decided("rule").cast("string"), "allow": decided("allow").cast("boolean")})
             .withColumns({"key": F.xxhash64("url"), "key2": F.xxhash64(F.lit(1), "url")}))
    keys = ["key", "key2"]
    urls = pages.groupBy(*keys).agg(F.first("url").alias("url"), F.first("allow").alias("allow"))
    places = saved(urls.select(*keys, "allow", F.explode(_grams(F.col("url"), order)).alias("gram")), "url-characters")
    trains = F.col("key") % CALIBRATION != 0
    grams = places.groupBy("gram").agg(F.count_if(F.col("allow") & trains).alias("accepted"), F.count_if(~F.col("allow") & trains).alias("rejected"))
    ratios = saved(log_ratios(saved(grams, "url-grams"), order), "url-log-ratios")
    scores = saved(places.join(ratios, "gram").groupBy(*keys).agg(F.avg("ratio").alias("score"), F.first("allow").alias("allow")), "url-scores")
    limit = _limit(scores.filter(F.col("allow").isNotNull() & ~trains))
    accepted = F.coalesce("allow", F.col("score") >= limit)
    return pages.join(scores.drop("allow"), keys).select("page_id", "host", "path", "rule", "score", F.when(accepted, "allow").otherwise("block").alias("verdict"))
