"""Judge web addresses by fixed rules first and by the record of their host otherwise.

A host's record is the number of its labelled pages and how many of them were
bad. Few labels say little, so records are shrunk: the whole table's rate is
the prior of each suffix (``com``), a suffix's estimate is the prior of its
registered domains (``example.com``), and a domain's estimate that of its
hosts, each as a beta distribution. How strongly a level is held to its prior
is estimated from how much the rates at that level really differ. A host is
blocked when even the cautious lower bound of its bad rate is above the limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recline.session import run_dir

Rule = tuple[str, str, str]  # (host, path, "allow" or "block")

# Labels under which country registries register domains.
GENERAL_LABELS = ["ac", "co", "com", "edu", "go", "gov", "mil", "ne", "net", "or", "org"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``(length, rule, verdict)``, or null.

    A rule fits its host and all subdomains when the path starts with the
    rule's. Of equally long rules, blocking ones win.
    """
    def one(rule: Rule) -> Column:
        name, prefix, verdict = rule
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        return F.when(fits, F.struct(F.lit(len(name + prefix)).alias("length"), F.lit(verdict).alias("verdict"),
                                     F.lit(name + prefix).alias("rule")))
    kind = "struct<length:int,verdict:string,rule:string>"
    return reduce(lambda best, rule: F.greatest(best, one(rule)), rules, F.lit(None).cast(kind)) \
        if rules else F.lit(None).cast(kind)


def _levels(host: Column) -> list[Column]:
    """The suffix of a host without its port, and its registered domain: the suffix and one label more.

    A suffix is the last label, or the last two where a general one stands
    before a country code (``co.uk``). A numeric address is its own domain.
    """
    bare = F.regexp_replace(host, r":\d*$", "")
    number = bare.rlike(r"^[0-9.]+$|^\[")
    country = bare.rlike(rf"(^|\.)({'|'.join(GENERAL_LABELS)})\.[a-z][a-z]$")
    return [F.when(number, bare).when(country, F.substring_index(bare, ".", -longer))
            .otherwise(F.substring_index(bare, ".", 1 - longer)) for longer in (2, 3)]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder once, so the levels above do not compute them again."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shrink(table: DataFrame, level: str, prior: str) -> DataFrame:
    """Add ``<level>_rate`` and ``<level>_weight``: the posterior mean and the prior's weight in pages.

    The weight comes from the moments of the rates at this level: the part of
    their spread around the prior that chance does not explain is the real
    spread. Without any, labels count as little as the bound on the weight allows.
    """
    p = F.col(prior)
    moments = table.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - p) ** 2).alias("spread"),
        F.sum(p * (1 - p)).alias("chance"), F.sum(F.col("n") * p * (1 - p)).alias("total"))
    # spread = chance + (total - chance) * rho, and the weight of the prior is 1 / rho - 1.
    rho = (F.col("spread") - F.col("chance")) / F.nullif(F.col("total") - F.col("chance"), F.lit(0.0))
    bounded = F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce(rho, F.lit(0.001))))
    weight = moments.select((1 / bounded - 1).alias(f"{level}_weight"))  # a single row
    return table.crossJoin(F.broadcast(weight)).withColumn(
        f"{level}_rate", (F.col("bad") + F.col(f"{level}_weight") * p) / (F.col("n") + F.col(f"{level}_weight")))


def host_reputation(outcomes: DataFrame, hosts: DataFrame | None = None, bound: float = 1.645) -> DataFrame:
    """``host, n, bad, rate, lower, upper`` from labelled pages ``host, bad`` (bad is 0 or 1).

    ``lower`` and ``upper`` bound the bad rate at ``bound`` standard deviations
    of the posterior. ``hosts`` adds hosts without labels, which get their
    domain's estimate. Outcomes with a null host or label are ignored.
    """
    labelled = outcomes.where("host is not null and bad is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad"))
    if hosts is not None:
        labelled = hosts.where("host is not null").select("host").distinct().join(labelled, "host", "left") \
            .fillna(0, ["n", "bad"])
    suffix, domain = _levels(F.col("host"))
    labelled = _stored(labelled.select("host", suffix.alias("suffix"), domain.alias("domain"), "n", "bad"), "host_totals")
    total = labelled.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))  # a single row
    suffixes = labelled.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = _shrink(suffixes.crossJoin(F.broadcast(total)), "suffix", "prior").select("suffix", "suffix_rate")
    domains = labelled.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = _shrink(domains.join(suffixes, "suffix"), "domain", "suffix_rate").select("domain", "domain_rate")
    domains = _stored(domains, "domain_rates")
    result = _shrink(labelled.join(domains, "domain"), "host", "domain_rate")
    rate = F.col("host_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + F.col("host_weight") + 1))
    return result.select("host", "n", "bad", rate.alias("rate"),
                         F.greatest(F.lit(0.0), rate - bound * deviation).alias("lower"),
                         F.least(F.lit(1.0), rate + bound * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.5,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``bad_rate`` and ``lower`` bound for every page.

    A page that no rule fits is blocked when its host's lower bound is above
    ``limit``. Null addresses and those without ``://`` have an empty host and
    path and are judged like any host. A repeated page id keeps a row for each
    of its rows.
    """
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(outcomes, parts.select("host")).select(
        "host", F.col("rate").alias("bad_rate"), F.col("lower").alias("lower_bound"))
    judged = parts.join(reputation, "host", "left")
    best = matching_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", best["rule"].alias("rule"),
                         F.coalesce(best["verdict"], method).alias("verdict"), "bad_rate", "lower_bound")
