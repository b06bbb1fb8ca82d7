"""URL verdicts from rules and, where none fits, from the reputation of the host.

A host's reputation is the share of its pages that turned out bad. Hosts with
few judged pages lean on their registered domain, domains on their suffix, and
suffixes on the whole collection: each level is a beta-binomial model whose
prior mean is the level above and whose prior strength is estimated from how
much the groups of that level really differ. A host without judged pages has the
reputation of the nearest level that has some. A host is blocked only if even the
lower bound of its posterior share is too high.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.llm.storage import saved

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two parts under which domains are registered.
TWO_PART_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "or.jp", "org.au", "org.uk",
)
#: The ampersand comes last, so that nothing is decoded twice.
_ENTITIES = (
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&apos;", "'"), ("&nbsp;", ""), ("&amp;", "&"),
)
_MARKUP = r"<[^>]*>|\s+"
_HEADING = r"(?s)^\s*<h1\b[^>]*>(.*?)</h1>"


def url_host(url: Column) -> Column:
    """From after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is a host and the beginning of a path, as in `example.org/news/`; it
    also fits all subdomains. The rules become part of the query, so they should
    be some hundreds at most.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    return F.when(
        F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)
    ).otherwise(F.substring_index(host, ".", -2))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior `mean` and `deviation` for groups with bad, n and the `prior` share of the level above.

    If all groups had the prior's share, the squared deviations of their counts
    would follow the binomial variance; the excess gives the correlation within
    groups and with it the strength of the prior. Groups with n = 0 say nothing
    about that and get the prior itself.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = groups.where("n > 0").agg(
        (
            F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / (F.col("n") * spread)) - F.count("*")
        ).alias("surplus"),
        F.sum(F.col("n") - 1).alias("pairs"),
    )
    within = F.greatest(F.lit(0.001), F.least(F.lit(0.99), F.coalesce(F.try_divide("surplus", "pairs"), F.lit(0.99))))
    strength = excess.select((1 / within - 1).alias("strength"))
    a, b = F.col("bad") + F.col("strength") * F.col("prior"), F.col("n") - F.col("bad") + F.col("strength") * (1 - F.col("prior"))
    return (
        groups.withColumn("strength", strength.scalar())
        .withColumn("mean", a / (a + b))
        .withColumn("deviation", F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))))
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, mean, deviation) of the share of bad pages, from pages (host, bad), bad being 1 or 0, or null if not judged.

    Rows without a host are left out. Without any judged page all hosts have a mean of one half.
    """
    hosts = saved(
        outcomes.where("host is not null")
        .groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
        .withColumn("domain", _domain(F.col("host")))
        .withColumn("suffix", _suffix(F.col("host")))
    )
    total = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).withColumn("prior", total.scalar())
    above = _shrunk(suffixes).select("suffix", F.col("mean").alias("prior"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).join(above, "suffix")
    above = _shrunk(domains).select("domain", F.col("mean").alias("prior"))
    return _shrunk(hosts.join(above, "domain")).select("host", "mean", "deviation")


def url_verdicts(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    worst: float = 0.5,
    deviations: float = 1.645,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict, bad_share) for each page.

    The longest fitting rule decides. Elsewhere a page is blocked if its host's
    posterior share of bad pages, less `deviations` standard deviations (1.645:
    one chance in twenty), is still above `worst`. Hosts without judged pages
    are held to the same bound with what is known of their registered domain,
    else of their suffix, else of all pages. `outcomes` has (url, bad).
    Null and repeated ids are judged row by row; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = outcomes.select(host.alias("host"), F.col("bad").cast("long").alias("bad"))
    known = host_reputation(judged.union(pages.select(url_host(F.col(url_column)).alias("host"), F.lit(None).cast("long"))))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    rows = rows.select("id", host.alias("host"), path.alias("path")).join(known, "host")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    bad = F.col("mean") - deviations * F.col("deviation") > worst
    return rows.select(
        F.col("id").alias(id_column), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bad, "block").otherwise("allow")).alias("verdict"), F.col("mean").alias("bad_share"),
    )


def _text_key(text: Column) -> Column:
    """Equal for texts that differ in white space only; null for null."""
    return F.md5(F.regexp_replace(text, r"\s+", ""))


def page_text(html: Column) -> Column:
    """The text of a page's article, or of its body if it has none, without tags and white space.

    A heading that only repeats how the text after it begins is left out. The two
    are compared before entities are decoded, as a heading may end inside one.
    """
    article = F.regexp_extract(html, r"(?s)<article\b[^>]*>(.*?)(?:</article>|$)", 1)
    body = F.regexp_replace(html, r"(?s)^.*?<body\b[^>]*>|<(script|style|head)\b.*?</\1>", "")
    main = F.when(F.rlike(html, F.lit(r"<article\b")), article).otherwise(body)
    heading = F.regexp_replace(F.regexp_extract(main, _HEADING, 1), _MARKUP, "")
    rest = F.regexp_replace(F.regexp_replace(main, _HEADING, ""), _MARKUP, "")
    text = F.when(F.startswith(rest, heading), rest).otherwise(F.concat(heading, rest))
    for escaped, plain in _ENTITIES:
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) for pages whose text was judged: bad is 1 if most documents with the page's whole text have low quality.

    Texts are compared by a hash that ignores white space. Documents are counted
    by it before they meet the pages, so a very common text costs one row. Pages
    without a judged document are left out.
    """
    judged = (
        documents.select("doc_id", _text_key(F.col("text")).alias("key"))
        .join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")
        .groupBy("key").agg((F.avg("quality") < 0.5).cast("long").alias("bad"))
    )
    return pages.select("url", _text_key(page_text(F.col("html"))).alias("key")).join(judged, "key").select("url", "bad")
