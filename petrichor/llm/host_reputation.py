"""Filter URLs by empirical Bayes host reputation, with allow/block rules as overrides.

Each host's bad-page rate has a beta posterior with a hierarchical prior. The prior mean comes from
the other hosts in its registered domain; the domain's prior comes from the public suffix, and the
suffix's from all pages. Each level's prior strength is estimated from the variance between its
nodes. Hosts with few labels shrink towards their parent, while those with many keep their own rate.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.llm.frames import broadcast_if_small, materialize_lookup, row_struct
from petrichor.sources.workspace import materialize, create_local_df

# Common two-label public suffixes. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Hierarchy levels from root to leaf. The root level has a single node, named ''.
LEVELS = ("web", "suffix", "domain", "host")

# Prior strength as a page pseudo-count: minimum, maximum, and default if it cannot be estimated.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNINFORMED = 2.0
_BISECTION_STEPS = 30


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first '://' to '/', '?' or '#'; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Return the path without query or fragment; empty if the URL is null or has no '://'."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fit_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Fit the reputation model on labelled pages (url, bad).

    Returns one row per node: level, name, unseen, n, n_bad, bad_share and bound. ``bad_share`` is
    the posterior mean, and ``bound`` is the lower credible bound at the given confidence. An
    ``unseen`` row is keyed by a parent's name and is the fallback for its unlabelled children.
    Pages without a label or a host are ignored. Pages are not deduplicated.
    """
    spark = outcomes.sparkSession
    labelled = outcomes.filter("bad IS NOT NULL").select(
        _normalize_host(extract_host(F.col("url"))), "bad"
    )
    by_host = labelled.filter("host <> ''").groupBy("host")
    counts = by_host.agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))
    counts = materialize(
        counts.select(*_host_hierarchy(F.col("host"), suffixes), "n", "n_bad")
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n", "n_bad")
    ]
    parents = create_local_df(
        spark,
        [("", *counts.agg(*sum_exprs).first(), 0.5, _UNINFORMED)],
        "name string, n bigint, n_bad bigint, prior double, strength double",
    )
    nodes = _with_level(parents, LEVELS[0], unseen=False)
    for parent_level, level in pairwise(LEVELS):
        by_node = counts.groupBy(
            F.col(parent_level).alias("parent"), F.col(level).alias("name")
        )
        parent_lookup = materialize_lookup(
            parents.select(F.col("name").alias("parent"), row_struct())
        )
        # Exclude a node's own pages from its prior to avoid double counting.
        prior = F.expr(
            "(row.n_bad - n_bad + row.strength * row.prior) / (row.n - n + row.strength) AS prior"
        )
        children = (
            by_node.agg(*sum_exprs)
            .join(parent_lookup, "parent")
            .select("name", "n", "n_bad", prior)
        )
        children = materialize(children)
        strength = F.lit(_prior_strength(children)).alias("strength")
        fallbacks = parents.select(
            "name", F.lit(0), F.lit(0), _posterior_mean(), strength
        )
        parents = children.select("*", strength)
        nodes = nodes.union(_with_level(parents, level, unseen=False))
        nodes = nodes.union(_with_level(fallbacks, level, unseen=True))
    concentration = F.col("n") + F.col("strength")
    mean = _posterior_mean()
    bound = _beta_quantile(
        concentration * mean, concentration * (1 - mean), 1 - confidence
    )
    return materialize(
        nodes.select(
            "level",
            "name",
            "unseen",
            "n",
            "n_bad",
            mean.alias("bad_share"),
            bound.alias("bound"),
        )
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_share: float = 0.5,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each page (page_id, url) as allowed or blocked.

    Returns one row per page: page_id, host, path, rule, verdict, bad_share and bound.

    ``rules`` maps 'host/path' to 'allow' or 'block'. A rule matches its host and all subdomains by
    path prefix. The longest rule takes precedence, with ties broken by the longer host. If no rule
    matches, a page is blocked when its host's ``bound`` exceeds ``max_bad_share``. A URL without a
    host is treated as having an unseen suffix.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    hosts = parsed.select(
        F.col("host").alias("written"), _normalize_host(F.col("host"))
    ).distinct()
    hierarchy = hosts.select("written", *_host_hierarchy(F.col("host"), suffixes))
    # Prefer the host's own row, then fall back to the unseen row of its nearest ancestor.
    level_filters = {"host": "NOT unseen AND level = 'host'"} | {
        parent: f"unseen AND level = '{level}'"
        for level, parent in pairwise(reversed(LEVELS))
    }
    for join_key, condition in level_filters.items():
        scores = reputation.filter(condition).select(
            "name", F.struct("bad_share", "bound")
        )
        scores = broadcast_if_small(scores.toDF(join_key, f"by_{join_key}"))
        hierarchy = hierarchy.join(scores, join_key, "left")
    score = F.coalesce(*(f"by_{join_key}" for join_key in level_filters)).alias(
        "standing"
    )
    host_scores = materialize_lookup(
        hierarchy.select(F.col("written").alias("host"), score)
    )
    matched_rule = _best_matching_rule(rules or {})
    default_verdict = F.when(
        F.col("standing.bound") > max_bad_share, "block"
    ).otherwise("allow")
    return parsed.join(host_scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], default_verdict).alias("verdict"),
        "standing.*",
    )


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (url, bad) for each page whose article matches a labelled document.

    ``bad`` means toxic or low quality. Pages and documents share no id, so the join key is a hash
    of their normalised text. If duplicates have conflicting labels, any bad label takes precedence.
    """
    article = F.regexp_extract("html", r"(?s)<article[^>]*>(?:\s*<h1.*?</h1>)?+(.*)", 1)
    text = F.regexp_replace(
        F.substring_index(article, "</article>", 1), r"<[^<>]*>|&#?\w+;", ""
    )
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels_by_hash = (
        materialize(documents.select("doc_id", _normalized_text_hash(F.col("text"))))
        .join(labels.select("doc_id", is_bad.alias("bad")), "doc_id")
        .groupBy("wording")
        .agg(F.bool_or("bad").alias("bad"))
    )
    page_hashes = materialize(pages.select("url", _normalized_text_hash(text)))
    return page_hashes.join(
        materialize_lookup(labels_by_hash.dropna()), "wording"
    ).select("url", "bad")


def _normalized_text_hash(text: Column) -> Column:
    """Hash a text's letters, digits and non-ASCII characters; return null if it has none."""
    cleaned = F.regexp_replace(text, r"[\p{Punct}\s]+", "")
    return F.nullif(
        F.xxhash64(F.coalesce(cleaned, F.lit(""))), F.xxhash64(F.lit(""))
    ).alias("wording")


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", ""
    ).alias("host")


def _host_hierarchy(host: Column, suffixes: Sequence[str]) -> list[Column]:
    """Return the host's node name at each hierarchy level.

    IP addresses get a synthetic suffix and domain that cannot collide with real hostnames.
    """
    n_labels = F.lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(host, ".", -size).isin(*suffixes)
        n_labels = F.when(is_listed, size).otherwise(n_labels)
    is_ip = host.rlike(r"^(\[.*\]|[0-9.]+)$")
    ip_domain = F.concat(F.lit("ip/"), host)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -count)

    return [
        F.lit("").alias("web"),
        F.when(is_ip, "ip/").otherwise(take_last_labels(n_labels)).alias("suffix"),
        F.when(is_ip, ip_domain)
        .otherwise(take_last_labels(n_labels + 1))
        .alias("domain"),
        host.alias("host"),
    ]


def _with_level(nodes: DataFrame, level: str, unseen: bool) -> DataFrame:
    return nodes.select("*", F.lit(level).alias("level"), F.lit(unseen).alias("unseen"))


def _posterior_mean() -> Column:
    return F.expr("(n_bad + strength * prior) / (n + strength)")


def _prior_strength(nodes: DataFrame) -> float:
    """Estimate a level's prior strength, as a page pseudo-count, by the method of moments.

    A beta-binomial count has variance ``n p (1 - p) (1 + (n - 1) / (strength + 1))``. Nodes are
    weighted by ``1 / n^2`` so that a single large host does not dominate the estimate.
    """
    variance = F.expr("prior * (1 - prior)")
    excess, max_excess = (
        nodes.filter("n > 1")
        .agg(
            F.sum(F.expr("pow(n_bad / n - prior, 2)") - variance / F.col("n")),
            F.sum(variance * (1 - 1 / F.col("n"))),
        )
        .first()
    )
    if not max_excess:
        return _UNINFORMED
    return (
        _STRONGEST
        if excess <= 0
        else min(max(max_excess / excess - 1, _WEAKEST), _STRONGEST)
    )


def _beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute a beta quantile by bisecting the CDF from Commons Math, which ships with Spark."""

    def bisect_step(lower: Column, step: Column) -> Column:
        midpoint = lower + F.pow(F.lit(0.5), step)
        java_method = map(
            F.lit, ("org.apache.commons.math3.special.Beta", "regularizedBeta")
        )
        cdf = F.reflect(*java_method, midpoint, alpha, beta).cast("double")
        return F.when(cdf <= probability, midpoint).otherwise(lower)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(0.0), bisect_step
    )


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return (rule, verdict) for the longest rule matching ``host`` and ``path``, or null."""
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"The rule {rule} must allow or block")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(slash + path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
