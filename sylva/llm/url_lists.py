"""Filtering web captures by dated URL lists.

A list entry says that a domain was added to or removed from a list on a date.  The
entries of a domain become intervals during which it was listed, and every capture is
held against the intervals that cover its fetch time, for its host and all parent
domains.  Today's list would judge old captures by what was learned later, and drop
pages whose domain had not been taken over yet.

A capture without a host or a fetch time matches nothing and stays.  Entries without a
domain, date or action are ignored; of entries for the same domain, list and time, an
addition wins.  Repeated captures are judged alike.  Empty tables give defined results:
without entries, every capture stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def domain_name(name: Column) -> Column:
    """``name`` in lower case without a final dot or a leading ``www.``; empty becomes null."""
    return F.nullif(F.regexp_replace(F.lower(F.btrim(name)), r"^www\.|\.$", ""), F.lit(""))


def host(url: Column) -> Column:
    """The host of ``url``, or null where it has none."""
    found = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return domain_name(found)


def parent_domains(name: Column) -> Column:
    """``a.b.org`` gives ``a.b.org``, ``b.org`` and ``org``."""
    labels = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def listed_intervals(entries: DataFrame) -> DataFrame:
    """When each domain was listed: ``list, domain, since, until``; a null end is open.

    ``entries`` has ``list, domain, entered_at`` and ``action``, ``add`` or ``remove``.
    """
    known = entries.select("list", domain_name(F.col("domain")).alias("domain"), "entered_at", "action").where(
        "domain IS NOT NULL AND entered_at IS NOT NULL AND action IN ('add', 'remove')"
    )
    states = known.groupBy("list", "domain", "entered_at").agg(F.min("action").alias("action"))
    later = Window.partitionBy("list", "domain").orderBy("entered_at")
    return (
        states.withColumn("until", F.lead("entered_at").over(later))
        .where("action = 'add'")
        .select("list", "domain", F.col("entered_at").alias("since"), "until")
    )


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the entries active when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``.  Adds ``host``; ``lists``, the lists it
    was on; ``domain`` and ``since`` of the closest match, which is the longest domain and
    then the latest entry; and ``kept``, whether it was on no list.
    """
    rows = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    intervals = listed_intervals(entries).alias("i")
    # Equal hosts fetched at one time share a verdict, which is looked up once.
    asked = rows.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("host", "fetched_at").distinct()
    names = asked.withColumn("name", F.explode(parent_domains(F.col("host")))).alias("n")
    active = (
        (F.col("n.name") == F.col("i.domain"))
        & (F.col("n.fetched_at") >= F.col("i.since"))
        & (F.col("i.until").isNull() | (F.col("n.fetched_at") < F.col("i.until")))
    )
    found = names.join(intervals, active).groupBy("host", "fetched_at").agg(
        F.array_sort(F.collect_set("list")).alias("lists"),
        F.max(F.struct(F.length("domain").alias("length"), "since", "domain")).alias("closest"),
    )
    return rows.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("closest.domain").alias("domain"), F.col("closest.since").alias("since"),
        F.col("lists").isNull().alias("kept"),
    )
