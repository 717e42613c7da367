"""Web captures against dated filter lists, as the lists stood when each page was fetched.

A list is a log of entries added and removed. Consecutive entries of one
pattern become validity intervals, and a capture is refused if the interval
that holds at its fetch time says so. A pattern is a domain, which covers its
subdomains, or a host with a path, which covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _host(url: Column) -> Column:
    """The host in lower case, without user, port and final dot."""
    authority = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#\s]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|\.?(:[0-9]*)?$", ""))


def _steps(url: Column) -> Column:
    """The steps of the path, without empty ones."""
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?#\s]*([^?#\s]*)", 1)
    return F.filter(F.split(path, "/"), lambda step: step != "")


def active_intervals(entries: DataFrame) -> DataFrame:
    """``list, pattern, since, until``: when each pattern of ``entries(list, pattern, action, since)`` was on its list.

    ``action`` is ``add`` or ``remove``; the interval holds from ``since`` on and
    ends before ``until`` (null: still on the list). Of entries with the same
    time, a removal wins. Repeated entries change nothing; entries without a
    pattern or time are void.
    """
    pattern = F.concat_ws("/", F.array(_host(F.col("pattern"))), _steps(F.col("pattern")))
    dated = (entries.select(F.coalesce("list", F.lit("")).alias("list"), pattern.alias("pattern"), "since", (F.col("action") == "remove").alias("off"))
             .where("pattern != '' and since is not null").groupBy("list", "pattern", "since").agg(F.max("off").alias("off")))
    later = Window.partitionBy("list", "pattern").orderBy("since")
    return dated.withColumn("until", F.lead("since").over(later)).where("not off").drop("off")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``capture_id, refused, lists, pattern`` for every row of ``captures``.

    ``lists`` names the lists that refuse it, in order, and ``pattern`` the
    longest pattern that does. A capture without a host or time is not refused.
    Every row is judged by its own URL and time, also if its id is null or
    repeated. Other columns are not read.
    """
    active = active_intervals(entries)
    deepest = active.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    seen = captures.select(F.col(id_col).alias("capture_id"), F.col(time_col).alias("at"), F.coalesce(_host(F.col(url_col)), F.lit("")).alias("host"),
                           F.coalesce(_steps(F.col(url_col)), F.array()).alias("steps"))
    # Whatever could match: the host's parent domains, and the host with each beginning of its path.
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    steps = F.slice("steps", 1, deepest)
    pages = F.transform(steps, lambda _, k: F.concat_ws("/", F.array("host"), F.slice(steps, F.lit(1), k + 1)))
    asked = (seen.where("at is not null and host != ''")
             .select("at", "host", F.col("steps"), F.explode(F.array_distinct(F.concat(domains, pages))).alias("pattern")))
    # The verdict follows from URL and time, so equal captures are judged once and each row then finds its own.
    hits = (asked.join(active, "pattern").where("since <= at and (until is null or at < until)").groupBy("at", "host", "steps")
            .agg(F.array_sort(F.collect_set("list")).alias("lists"), F.max(F.struct(F.length("pattern"), "pattern")).alias("longest")))
    return (seen.join(hits, ["at", "host", "steps"], "left")
            .select("capture_id", F.col("lists").isNotNull().alias("refused"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "longest.pattern"))
