"""Judge page addresses by explicit rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.session import stored

#: Labels under which registrars of country domains sell names, as in ``example.co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

#: Words of a host name that mark its pages as junk: advertising, gambling, adult and fraud sites.
JUNK_WORDS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "bingo", "casino", "dating", "escort", "gambling", "hack", "jackpot",
    "loan", "loans", "lottery", "nude", "pharmacy", "pill", "pills", "poker", "porn", "sex", "slots", "spam", "track",
    "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    site: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule], value: str = "site") -> Column:
    """``value`` of the longest rule that fits, the first given of equal ones; null if none fits."""
    out = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.site)):
        name, slash, start = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(getattr(rule, value))).otherwise(out)
    return out


def has_junk_word(host: Column) -> Column:
    """Whether a word of the host name, between dots, hyphens and underscores, is a junk word."""
    return F.arrays_overlap(F.split(host, r"[._-]"), F.array(*(F.lit(w) for w in JUNK_WORDS)))


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered: the suffix and one label."""
    second = "|".join(SECOND_LEVEL)
    found = F.regexp_extract(host, rf"([^.]+\.(?:(?:{second})\.[a-z]{{2}}|[^.]+))$", 1)
    return F.when(found == "", host).otherwise(found)


def host_reputation(
    outcomes: DataFrame, prior_pages: float = 10.0, least_prior_pages: float = 0.25, deviations: float = 1.0
) -> DataFrame:
    """Bad share of each host's pages, shrunk towards its domain, suffix and the whole web.

    ``outcomes`` has ``host`` and boolean ``bad`` (null: not labelled). Returns a row per host:
    ``host``, ``labelled``, ``bad_share`` (posterior mean) and ``bad_at_least`` (that many standard
    deviations lower). Hosts without labels take what their domain shows.

    At each level the counts update a beta prior centred on the level above, worth
    at most ``prior_pages`` pages. How alike the pages of one member are sets that weight: if bad and
    good pages mix within hosts, a few pages say little about a host, and if hosts are all bad or
    all good, one page says nearly everything (the prior then counts for ``least_prior_pages``).
    Only members with two labelled pages or more can show this. A bound on the posterior keeps a
    host with little evidence.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k")
    )
    levels = stored(
        hosts.withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")),
        "hosts",
    )
    total = levels.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    above: DataFrame = levels.select("suffix").distinct().withColumn(
        "prior", F.lit(((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1.0))
    )
    parent = "suffix"
    for level in ("suffix", "domain", "host"):
        counts = levels.groupBy(*dict.fromkeys((parent, level))).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        joined = counts.join(above, parent)
        moments = joined.where("n > 1").agg(
            F.sum(F.col("k") * (F.col("n") - F.col("k")) / (F.col("n") - 1)).alias("within"),
            F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("most"),
        ).first()
        mixed = min(1.0, moments["within"] / moments["most"]) if moments["most"] else 1.0
        strength = prior_pages if mixed == 1 else min(prior_pages, max(least_prior_pages, mixed / (1 - mixed)))
        alpha = F.col("prior") * strength + F.col("k")
        size = F.col("n") + F.lit(strength)
        share = alpha / size
        bound = F.greatest(share - deviations * F.sqrt(share * (1 - share) / (size + 1)), F.lit(0.0))
        above = stored(
            joined.select(level, F.col("n").alias("labelled"), share.alias("prior"), bound.alias("bad_at_least")), f"{level}-reputation"
        )
        if level != "host":
            above = above.select(level, "prior")
        parent = level
    return above.withColumnRenamed("prior", "bad_share")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_bad_share: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    outcome: Column | None = None,
) -> DataFrame:
    """Allow or block every page by its address.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (the longest that
    fits the host or a parent of it and the start of the path, else null) and ``verdict``. A rule
    decides its pages. Others are blocked if the lower bound of their host's bad share exceeds
    ``max_bad_share``. ``outcome`` says which pages are known to be bad (boolean, null: unknown);
    by default a page is bad if its host name has a junk word. Null urls and those without ``://``
    have an empty host and path and are judged as one host.
    """
    parts = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        (has_junk_word(url_host(F.col(url_col))) if outcome is None else outcome).alias("bad"),
    )
    host, path = F.col("host"), F.col("path")
    judged = parts.withColumn("rule", matching_rule(host, path, rules)).withColumn(
        "by_rule", matching_rule(host, path, rules, "verdict")
    )
    reputation = host_reputation(parts.select("host", "bad"))
    verdict = F.coalesce("by_rule", F.when(F.col("bad_at_least") > max_bad_share, "block").otherwise("allow"))
    return judged.join(reputation, "host").select(
        id_col, "host", "path", "rule", verdict.alias("verdict"), "labelled", "bad_share", "bad_at_least"
    )
