"""Removing boilerplate: lines that stand on many different sites.

Each line's sites are counted by a HyperLogLog sketch, merged in the same
aggregation that counts its occurrences. Only lines whose estimate lies near the
threshold have their distinct sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import same_columns, saved, text_or_empty

#: A line on at least so many sites is boilerplate.
MOST_SITES = 10
#: log2 of a sketch's registers, and the standard errors around the threshold within which counts are made exact.
SKETCH_BITS, ERRORS = 10, 4


def _line_hash(line: Column) -> Column:
    """Hash of a line without the ASCII white space around it."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\v\f")))


def boilerplate_lines(lines: DataFrame, sites: int = MOST_SITES) -> DataFrame:
    """The hashes of the lines (``line``, ``site``) that stand on at least ``sites`` distinct sites."""
    spread = lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    # The estimate is only read for lines that occur often enough to matter.
    spread = spread.where(F.col("n") >= sites).select("line", F.hll_sketch_estimate("sketch").alias("estimate"))
    margin = ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = saved(spread.where(F.col("estimate") >= sites * (1 - margin) - 1), "line-spread")
    certain = F.col("estimate") > sites * (1 + margin) + 1
    near = lines.join(spread.where(~certain).select("line"), "line", "left_semi").distinct()
    exact = near.groupBy("line").agg(F.count("*").alias("exact")).where(F.col("exact") >= sites)
    return spread.where(certain).select("line").unionByName(exact.select("line"))


@same_columns
def remove_boilerplate(docs: DataFrame, sites: int = MOST_SITES, text_col: str = "text", site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """The same rows without their boilerplate lines; texts with none stay as they are.

    Lines end at line feeds and are compared without surrounding white space;
    blank lines always stay. A null site counts as one site, a null text stays
    null. A text that holds nothing but boilerplate is a copy of a whole page,
    which document deduplication handles, and keeps all its lines. With
    ``removed_col`` the number of removed lines is added.
    """
    text = text_or_empty(text_col)
    hashes = F.transform(F.split(text, "\n"), lambda x: F.when(F.regexp_like(x, F.lit(r"\S")), _line_hash(x)))
    own = docs.select(F.xxhash64(text, F.lit("lines")).alias("_key"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.explode(F.array_distinct(hashes)).alias("line")).where("line IS NOT NULL")
    own = saved(own, "lines")
    common = saved(boilerplate_lines(own.select("line", "site"), sites), "boilerplate")
    hit = own.select("_key", "line").distinct().join(common, "line").groupBy("_key").agg(F.collect_set("line").alias("_common"))
    rows = docs.withColumn("_key", F.xxhash64(text, F.lit("lines"))).join(hit, "_key", "left")
    lines = F.split(F.col(text_col), "\n")
    stays = lambda x: ~F.coalesce(F.array_contains("_common", _line_hash(x)), F.lit(False))
    kept = F.filter(lines, stays)
    rows = rows.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    changed = F.coalesce(F.exists("_kept", lambda x: F.regexp_like(x, F.lit(r"\S"))), F.lit(False))
    removed = F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0).cast("long")
    columns = [F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return rows.select(*columns, *([removed.alias(removed_col)] if removed_col else []))


def boilerplate_digest(docs: DataFrame) -> DataFrame:
    """Per document its text without boilerplate and the number of lines removed."""
    return remove_boilerplate(docs.select("doc_id", "text", "source"), removed_col="n_removed").drop("source")
