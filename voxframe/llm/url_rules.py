"""Judging web addresses by written rules, and the rest by rules mined from those.

Written rules name a host and the start of a path. The addresses that they
decide serve as labelled examples: frequent pattern mining finds combinations of
address parts that nearly always get the same verdict. Such a mined rule judges
the addresses that no written rule fits.

Addresses with the same parts are judged once. Each mined rule is listed under
its rarest part only, so an address meets few rules that do not fit.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.session import run_folder

ALLOW, BLOCK = "allow", "block"
#: A mined rule must hold for this share of the labelled addresses, and be right this often.
MIN_SUPPORT, MIN_CONFIDENCE = 0.001, 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest of the ``rules`` (verdict, host, path) that fits, or null.

    A rule fits its host and all hosts below it, where the path starts with the rule's.
    """
    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)

    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1], r[2]))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for v, h, p in ordered])


def address_parts(url: Column) -> Column:
    """What mined rules look at: at most seven parts of an address, each marked with its kind.

    Numbers become ``#``. Because their number is fixed, so is that of their combinations.
    """
    host, path = host_of(url), path_of(url)
    labels, steps = F.split(host, "\\."), F.split(path, "/")
    levels = F.size(labels)

    def part(kind: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(kind + ":"), F.regexp_replace(value, "[0-9]+", "#")))

    parts = [part("top", F.element_at(labels, -1)),
             part("domain", F.when(levels > 1, F.concat_ws(".", F.slice(labels, -2, 2)))),
             part("below", F.when(levels > 2, F.get(labels, levels - 3))),
             part("first", F.when(levels > 3, F.get(labels, F.lit(0)))),
             part("folder", F.when(F.size(steps) > 2, F.get(steps, F.lit(1)))),
             part("ending", F.regexp_extract(path, "\\.([^./]*)$", 1)),
             part("query", F.coalesce(F.regexp_extract(url, "^[^?#]*\\?([^=&#]*)", 1), F.lit("")))]
    return F.array_compact(F.array(*parts))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Combinations of parts that nearly always get one verdict.

    ``labelled`` has the columns ``parts`` and ``verdict``. Returns ``needs``
    (parts that must all be there), ``verdict``, ``confidence``, ``support``
    and ``part``, the one under which the rule is listed: that with the fewest rules.
    """
    marked = labelled.select(F.array_append("parts", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(marked)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("needs"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence", "support")
    listed = rules.withColumn("part", F.explode("needs"))
    use = listed.groupBy("part").agg(F.count(F.lit(1)).alias("uses"))
    return (listed.join(use, "part").groupBy("needs", "verdict", "confidence", "support")
            .agg(F.min_by("part", F.struct("uses", "part")).alias("part")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``rules`` are (verdict, host, path). ``rule`` names the longest that fits.
    Without one, the mined rule with the highest confidence decides (then the one with
    more support, then the more specific), named by its parts; without that the address is
    allowed. Null addresses and those without ``://`` have an empty host and
    path. Rows that repeat stay; columns of ``pages`` with the names of
    results are replaced. An empty table gives no rows.
    """
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "url_rules")
    url = F.col(url_col)
    names = ["host", "path", "rule", "verdict", "mined_rule"]
    others = [F.col(c) for c in pages.columns if c not in names]
    judged = pages.select(*others, host_of(url).alias("host"), path_of(url).alias("path"),
                          address_parts(url).alias("_parts"))
    judged = judged.withColumn("_written", written_rule(F.col("host"), F.col("path"), rules))

    labelled = judged.where("_written is not null").select(F.col("_parts").alias("parts"), "_written.verdict")
    mine_rules(labelled, min_support, min_confidence).write.parquet(f"{folder}/mined")
    mined = spark.read.parquet(f"{folder}/mined")
    kinds = judged.where("_written is null").select("_parts").distinct()
    best = F.struct("confidence", "support", F.size("needs").alias("size"), "needs")
    fitting = (kinds.withColumn("part", F.explode("_parts")).join(mined, "part")
               .where(F.size(F.array_except("needs", "_parts")) == 0)
               .groupBy("_parts").agg(F.max_by(F.struct("verdict", "needs"), best).alias("_mined")))
    unfit = F.col("_written").isNull()
    return judged.join(fitting, "_parts", "left").select(
        *others, "host", "path", F.col("_written.rule").alias("rule"),
        F.coalesce("_written.verdict", "_mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(unfit, F.concat_ws(" ", "_mined.needs")).alias("mined_rule"))
