"""URL filter: fixed rules for hosts and paths, and boosted trees for all other URLs.

The trees learn from the URLs that a rule decides, by lexical features only:
lengths, depth, share of digits, entropy, parameter counts and how often the
host's endings are blocked. Everything is DataFrame expressions and Spark's own
tree learner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Labelled URLs that the trees are fitted on, about, and the seed of their choice.
TRAINING_URLS = 20_000
SEED = 7
TREES, DEPTH = 12, 4
# How strongly an ending's share of blocked URLs is drawn to one half when few URLs have it.
PRIOR_URLS = 20
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens",
    "dot_in_path", "secure", "ending_blocked", "domain_blocked", "folder_blocked",
]


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, for each row.

    The longest fitting rule decides; the trees judge URLs without one, null and
    malformed ones included. If the rules decide no URL, or all alike, there is
    nothing to tell apart and the rest is allowed. Columns other than ``page_id``
    and ``url`` play no part.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = urls.withColumns({"rule": rule, "given": verdict})
    verdicts = {row.given: row["count"] for row in ruled.groupBy("given").count().collect()}
    labelled = verdicts.get(ALLOW, 0) + verdicts.get(BLOCK, 0)
    if not (verdicts.get(ALLOW) and verdicts.get(BLOCK)):
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("given", F.lit(ALLOW)).alias("verdict"))

    known = ruled.where("given is not null").withColumn("label", F.when(F.col("given") == BLOCK, 1.0).otherwise(0.0))
    features = _lexical(ruled)
    for name, key in _endings().items():
        features = _with_blocked_share(features, known, name, key)
    features = features.withColumn("label", F.when(F.col("given") == BLOCK, 1.0).otherwise(0.0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = features.where("given is not null").where(F.pmod(F.xxhash64("page_id", "url"), F.lit(labelled)) < TRAINING_URLS)
    # Half of the examples hide each ending, so that the trees also learn to judge hosts never seen.
    hidden = {
        name: F.when(F.pmod(F.xxhash64("url", F.lit(name)), F.lit(2)) == 0, 0.5).otherwise(F.col(name)) for name in _endings()
    }
    sample = assembler.transform(sample.withColumns(hidden))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED, maxMemoryInMB=64).fit(sample.select("features", "label"))
    judged = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return trees.transform(assembler.transform(features)).select("page_id", "host", "path", "rule", F.coalesce("given", judged).alias("verdict"))


def _endings() -> dict[str, Column]:
    """Parts of a URL that many URLs share: the last host label, the last two, and the first folder."""
    return {
        "ending_blocked": F.substring_index("host", ".", -1),
        "domain_blocked": F.substring_index("host", ".", -2),
        "folder_blocked": F.substring_index(F.substring("path", 2, 1 << 30), "/", 1),
    }


def _with_blocked_share(urls: DataFrame, known: DataFrame, name: str, key: Column) -> DataFrame:
    """Add how often labelled URLs with the same ``key`` are blocked, drawn to one half for few of them."""
    shares = known.groupBy(key.alias(f"{name}_key")).agg(
        ((F.sum("label") + PRIOR_URLS / 2) / (F.count(F.lit(1)) + PRIOR_URLS)).alias(f"{name}_share")
    )
    joined = urls.withColumn(f"{name}_of", key).join(shares, F.col(f"{name}_of") == F.col(f"{name}_key"), "left")
    return joined.withColumn(name, F.coalesce(f"{name}_share", F.lit(0.5))).drop(f"{name}_of", f"{name}_key", f"{name}_share")


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    signs = F.split(F.lower(url), "")
    share = lambda sign: (F.length(url) - F.length(F.replace(F.lower(url), sign, F.lit("")))) / length
    entropy = F.aggregate(
        F.array_distinct(signs), F.lit(0.0), lambda total, sign: total - F.when(sign != "", share(sign) * F.log2(share(sign))).otherwise(0.0)
    )
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), r"\."), "digits": count(url, "[0-9]") / length,
        "entropy": entropy, "parameters": count(url, "[?&]"), "hyphens": count(url, "[-_]"),
        "dot_in_path": F.col("path").contains(".").cast("int"), "secure": url.startswith("https").cast("int"),
    })
