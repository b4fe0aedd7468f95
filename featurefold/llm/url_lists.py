"""URL filtering by lists that change over time.

A list entry is an event: from a date on, a host or a path below it is listed or no longer listed.
The events of one entry become intervals in which it is active. Every capture is then judged by the
entries that were active when it was fetched, whatever the list says today.

An entry covers its host with all subdomains, or a path with all below it. Letter case of the host,
the scheme, ``www.``, a port, user names and anything after ``?`` or ``#`` do not matter. Of several
events of one entry at the same moment, delisting wins. A capture without a URL or a fetch time
matches nothing and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _address(url: Column) -> Column:
    """Host and path of a URL, without what does not matter for lists."""
    bare = F.regexp_replace(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/@]*@", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"^www\.|\.?(:\d*)?$", "")
    path = F.regexp_replace(F.regexp_replace(bare, r"^[^/]*", ""), "/+$", "")
    return F.concat(host, path)


def listed_intervals(events: DataFrame) -> DataFrame:
    """Intervals of entry, active_from and active_until (null: still active), end exclusive.

    ``events`` has entry, listed and effective_at; rows with a null in any of them are left out.
    Repeated events change nothing.
    """
    states = (events.dropna(subset=["entry", "listed", "effective_at"])
              .groupBy(_address(F.col("entry")).alias("entry"), "effective_at")
              .agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("entry").orderBy("effective_at")
    return (states.withColumn("active_until", F.lead("effective_at").over(history))
            .where("listed AND entry <> ''")
            .select("entry", F.col("effective_at").alias("active_from"), "active_until"))


def _covering_entries(address: Column) -> Column:
    """Every entry that would cover the address: its host's parents, and the paths above it."""
    host, path = F.substring_index(address, "/", 1), F.regexp_replace(address, r"^[^/]*/?", "")
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(path != "", F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/")))).otherwise(F.array())
    return F.array_distinct(F.concat(hosts, paths))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """The captures with ``blocked_by``, the entries active at fetch time, and ``blocked``.

    Columns of these names that the captures already have are replaced.

    ``captures`` has url, fetched_at and any other columns. A host with a third of all captures
    is no burden: its captures meet one short history for each entry, and the join can split them.
    """
    row = F.struct(*[F.col(c) for c in captures.columns if c not in ("blocked", "blocked_by")])
    rows = captures.select(row.alias("row"), F.struct("url", "fetched_at").alias("fetch"))
    # Captures of the same URL at the same moment are judged once.
    asked = (rows.select("fetch").where("fetch.url IS NOT NULL AND fetch.fetched_at IS NOT NULL").distinct()
             .select("fetch", F.explode(_covering_entries(_address(F.col("fetch.url")))).alias("entry")))
    active = F.col("fetch.fetched_at") >= F.col("active_from")
    active &= F.col("active_until").isNull() | (F.col("fetch.fetched_at") < F.col("active_until"))
    blocked = (asked.join(listed_intervals(events), "entry").where(active)
               .groupBy("fetch").agg(F.array_sort(F.collect_set("entry")).alias("blocked_by")))
    return rows.join(blocked, "fetch", "left").select(
        "row.*", F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
        F.col("blocked_by").isNotNull().alias("blocked"))


def drop_listed(captures: DataFrame, events: DataFrame) -> DataFrame:
    """The captures that no active entry covered when they were fetched, all columns unchanged."""
    packed = captures.select("url", "fetched_at", F.struct(*captures.columns).alias("capture"))
    return judge_captures(packed, events).where(~F.col("blocked")).select("capture.*")
