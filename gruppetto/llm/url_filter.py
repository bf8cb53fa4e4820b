"""Web addresses allowed or blocked by a list of rules.

A rule names a host, with all its subdomains, and the start of a path.  Every
address is expanded into the expressions that a rule could have for it: each
suffix of its host with each start of its path that is as long as some rule's.
Expressions meet rules on a short prefix of their hashes, which keeps the joined
rows narrow, and the full digest then confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, plain capitals lowered) and path (from there on,
    without query and fragment) of a URL; both are empty without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _digests(expression: Column) -> list[Column]:
    """The hash prefix to join on, and the full digest."""
    digest = F.sha2(expression, 256)
    return [F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").alias("prefix"), digest.alias("digest")]


def filter_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules (host, path, verdict)`` are matched as they are: the host in lower case
    and the path with its leading slash.  The longest rule that fits an address
    decides; of two equally long ones the one with the longer host, and of two
    verdicts for the same rule ``block``.  Addresses that no rule fits, null ones
    included, get ``default`` and a null rule.  Columns of these names in ``pages`` are
    replaced; its rows are neither dropped nor multiplied.
    """
    rules = materialize(rules.where("host is not null").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")))
    # At most as many lengths as a URL has characters.
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())
    signs = broadcast_if_small(materialize(rules.select(
        *_digests(F.concat("host", "path")), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"), "verdict").withColumnRenamed("digest", "rule_digest")))

    host, path = host_and_path(F.col(url_column))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (pages.select("host", "path").where("host <> ''").distinct()
                   .withColumn("suffix", F.explode(suffixes)).withColumn("length", F.explode(starts))
                   .select("host", "path", *_digests(F.concat("suffix", F.expr("left(path, length)")))))
    # Digests are compared while the best rule is chosen: in a filter, Spark would add them to the join's keys.
    fitting = F.when(F.col("digest") == F.col("rule_digest"),
                     F.struct(F.length("rule").alias("n"), "host_length", "rule", "verdict"))
    found = expressions.join(signs, "prefix").groupBy("host", "path").agg(F.max(fitting).alias("best"))
    found = found.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "best")
    return (pages.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .select(*pages.columns, F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
