"""Deciding for every page capture whether its address was listed when it was fetched.

Lists change over time, so their dated entries become validity intervals and
each capture meets the entries that were active at its own fetch time.  Only
built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import checkpointed
from encore.llm.columns import others, quoted

BROADCAST_INTERVALS = 500_000
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case without a last dot; null without one."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated list entries as intervals (``domain``, ``action``, ``since``, ``until``, ``depth``).

    ``entries`` has ``domain``, ``action`` (any text; null ends the listing)
    and ``listed_at``.  An entry holds until the next one of its domain, the
    last one for good.  Of several at one time the greatest action counts
    (null is the least), so repeated rows change nothing.  Entries without a
    domain or time are left out.
    """
    domain = F.btrim(F.lower("domain"), F.lit(". "))
    dated = (entries.select(domain.alias("domain"), "action", F.col("listed_at").alias("since"))
             .where("domain != '' and since is not null")
             .groupBy("domain", "since").agg(F.max("action").alias("action")))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return (dated.withColumn("until", following).where("action is not null")
            .withColumn("depth", F.size(F.split("domain", r"\."))))


def with_list_action(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                     time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with the ``action`` of the list entry that applied to them, and its ``listed_domain``.

    An entry covers its domain and all subdomains; the longest listed domain
    wins.  Both columns are null when nothing applied, or when the URL has no
    host or the capture no time.  They replace input columns of these names.

    A domain's intervals do not overlap, so each join finds one entry at most
    and rows are neither multiplied nor regrouped.  There is one join per
    number of labels that listed domains have.
    """
    keep = others(captures, ["action", "listed_domain"])
    intervals = checkpointed(validity_intervals(entries))
    sizes = {r.depth: r["count"] for r in intervals.groupBy("depth").count().collect()}
    found = captures.select(*[F.col(quoted(c)) for c in keep], F.col(quoted(time_col)).alias("__at"),
                            F.split(host_of(F.col(quoted(url_col))), r"\.").alias("__labels"))
    for depth, size in sorted(sizes.items()):
        level = intervals.where(F.col("depth") == depth).select(
            F.col("domain").alias(f"__d{depth}"), F.col("action").alias(f"__a{depth}"), "since", "until")
        level = F.broadcast(level) if size <= BROADCAST_INTERVALS else level
        ending = F.when(F.size("__labels") >= depth, F.array_join(F.slice("__labels", -depth, depth), "."))
        active = (F.col("__at") >= F.col("since")) & (F.col("until").isNull() | (F.col("__at") < F.col("until")))
        found = found.withColumn("__ending", ending).join(
            level, (F.col("__ending") == F.col(f"__d{depth}")) & active, "left").drop("since", "until", "__ending")
    longest = sorted(sizes, reverse=True)
    none = F.lit(None).cast("string")
    return found.select(*[F.col(quoted(c)) for c in keep],
                        F.coalesce(*[F.col(f"__a{d}") for d in longest], none).alias("action"),
                        F.coalesce(*[F.col(f"__d{d}") for d in longest], none).alias("listed_domain"))
