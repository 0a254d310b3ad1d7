"""URL filtering by rules and by the reputation of hosts.

Curated rules decide the pages that they fit. Those pages are also labelled outcomes from which
every other host gets a reputation: the share of bad pages, as a beta posterior. Its prior comes from the registered
domain, whose own prior comes from its suffix, and that one's from all pages. Few or no outcomes
leave a host near its domain. Many pages of one member say little about the others, so they count for
little in the prior, and doubt about a prior stays in what follows from it. A page is blocked if its
host is bad beyond reasonable doubt.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.session import saved


class Rule(NamedTuple):
    """What to do with pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
#: Labels below which owners register names when a country's two letters follow, as in co.uk; elsewhere they do so below the last label.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "gv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
#: Pages that a prior counts for where the outcomes can't tell.
USUAL_STRENGTH = 2.0
#: Members with outcomes from which on they can.
ENOUGH_MEMBERS = 10


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``; both are empty without ``://``."""
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rows = pages.withColumn("_rest", F.regexp_extract(after, r"(?s)^([^?#]*)", 1))
    host = F.translate(F.regexp_extract("_rest", r"(?s)^([^/]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.withColumn("host", F.coalesce(host, F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract("_rest", r"(?s)^[^/]*(.*)$", 1), F.lit(""))).drop("_rest")


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The (rule, verdict) that fits ``host`` and ``path`` with the longest text, else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _outcomes(members: DataFrame, *names: str) -> DataFrame:
    """Outcomes of the next level up. All pages of one member count for ``USUAL_STRENGTH + 1`` at most."""
    worth = (USUAL_STRENGTH + 1) / (F.col("n") + USUAL_STRENGTH)
    return members.groupBy(*names).agg(F.sum(F.col("bad") * worth).alias("bad"), F.sum(F.col("n") * worth).alias("n"))


def _shrunk(level: DataFrame, parent: DataFrame, up: str) -> DataFrame:
    """Shares of bad pages of one level, each shrunk towards the mean of its parent.

    ``level`` has (bad, n) and the parent's name ``up``. Adds the posterior ``mean`` and its ``variance``, which
    includes the parent's as far as the mean rests on it. How many pages the prior counts for follows from
    how much further the shares lie from their priors than as many draws would.
    """
    rows = level.join(parent.select(up, F.col("mean").alias("prior"), F.col("variance").alias("prior_variance")), up)
    spread = F.col("prior") * (1 - F.col("prior"))
    members, seen, drawn, most = rows.where("n > 1").agg(
        F.count("*"), F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), F.lit(2))), F.sum(spread),
        F.sum(F.col("n") * spread)).first()
    told = members >= ENOUGH_MEMBERS and most > drawn
    strength = min(1000.0, max(1.0, (most - drawn) / max(seen - drawn, 1e-9) - 1)) if told else USUAL_STRENGTH
    mean, pages = (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength), F.col("n") + strength
    return rows.withColumn("mean", mean).withColumn(
        "variance", F.col("mean") * (1 - F.col("mean")) / (pages + 1) + F.pow(strength / pages, F.lit(2)) * F.col("prior_variance"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, doubt) of every host in ``outcomes(host, bad)``; ``bad`` is null for unlabelled pages.

    ``doubt`` is the posterior standard deviation. Without any outcome every host has a share of one half.
    """
    labels = F.split("host", r"\.")
    shared = F.get(F.reverse(labels), F.lit(1)).isin(*SHARED_LABELS) & F.col("host").rlike(r"\.[a-z]{2}$")
    ending = lambda n: F.concat_ws(".", F.slice(labels, -n, n))
    domain = F.coalesce(F.nullif(F.when(shared, ending(3)).otherwise(ending(2)), F.lit("")), F.col("host"))
    hosts = saved(outcomes.groupBy("host").agg(F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
                  .select("host", domain.alias("domain"), F.when(shared, ending(2)).otherwise(ending(1)).alias("suffix"),
                          F.lit("").alias("all"), "bad", "n"), "hosts")
    domains = _outcomes(hosts, "domain", "suffix", "all")
    suffixes = _outcomes(domains, "suffix", "all")
    found = _outcomes(suffixes, "all").withColumn("mean", (F.col("bad") + 1) / (F.col("n") + 2)).withColumn(
        "variance", F.col("mean") * (1 - F.col("mean")) / (F.col("n") + 3))
    for level, up in ((suffixes, "all"), (domains, "suffix"), (hosts, "domain")):
        found = _shrunk(level, found, up)
    return found.select("host", F.col("mean").alias("bad_share"), F.sqrt("variance").alias("doubt"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = 0.5, certainty: float = 2.0) -> DataFrame:
    """``pages`` with host, path, rule, verdict, bad_share and doubt; existing columns of these names are replaced.

    A page that a rule fits gets the rule's verdict. Any other is blocked when its host's share of bad pages,
    less ``certainty`` standard deviations of doubt, is over ``most_bad``, and allowed otherwise. A null
    url has an empty host, which is judged like any host.
    """
    new = ("host", "path", "rule", "verdict", "bad_share", "doubt")
    rows = with_host_and_path(pages.select(F.struct("*").alias("row"), "url")).withColumn("found", longest_rule(rules))
    known = host_reputation(rows.select("host", (F.col("found.verdict") == "block").alias("bad")))
    blocked = F.col("bad_share") - certainty * F.col("doubt") > most_bad
    verdict = F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow"))
    return rows.join(known, "host").select(*(F.col(f"row.`{c}`") for c in pages.columns if c not in new), "host", "path",
                                           "found.rule", verdict.alias("verdict"), "bad_share", "doubt")


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether to keep every page, by its url."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")
