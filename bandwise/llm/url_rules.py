"""Dated URL lists applied to web captures as they stood when each was fetched.

A list is a history: an entry says from when on a domain is blocked, allowed
or no longer listed. Each entry holds until the next one for its domain, which
gives validity intervals. A capture is matched with the entries of its host
and of every parent domain that hold at its fetch time; the entry of the most
specific domain decides.

Everything runs on built-in column functions and one equality join on the
domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, spread
from bandwise.operators.sizing import broadcast_if_small

ACTIONS = ("block", "allow", "unlist")


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and closing dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@\\]*@)?([^/?#:\\\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and all domains above it, the longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``action``, ``category``, ``since``, ``until`` (exclusive, null if open) of each entry.

    Of entries with the same domain and time, ``allow`` goes before ``block``
    before ``unlist``, then the first category by name. Entries without a
    domain, a time or a known action are left out.
    """
    rows = column_names(entries, {c: c for c in ("domain", "action", "category", "listed_at")}) \
        .withColumn("domain", F.rtrim(F.lower(F.trim("domain")), F.lit("."))) \
        .where(F.col("action").isin(*ACTIONS) & F.col("listed_at").isNotNull() & (F.col("domain") != ""))
    one = rows.groupBy("domain", F.col("listed_at").alias("since")).agg(F.min(F.struct(
        F.array_position(F.array(F.lit("allow"), F.lit("block"), F.lit("unlist")), F.col("action")).alias("order"),
        "category", "action")).alias("e"))
    history = Window.partitionBy("domain").orderBy("since")
    return one.select("domain", "e.action", "e.category", "since", F.lead("since").over(history).alias("until"))


def apply_url_lists(captures: DataFrame, entries: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Decide on every capture by the list entries that held when it was fetched.

    Returns one row per capture row: the id, ``host``, ``fetched_at``,
    ``blocked``, and ``domain``, ``category`` and ``since`` of the deciding
    entry (null if none). A capture without a host or a time matches nothing
    and is not blocked.
    """
    rows = column_names(captures, {"id": id_column, "url": url_column, "fetched_at": time_column}) \
        .select("id", url_host(F.col("url")).alias("host"), "fetched_at")
    rules = validity_intervals(entries).where("action <> 'unlist'")
    times = rows.where("host is not null and fetched_at is not null").groupBy("host", "fetched_at").agg(
        F.count("*").alias("n"))  # captures of a host at one moment share their answer
    asked = times.select("host", "fetched_at", F.explode(parent_domains(F.col("host"))).alias("domain"))
    held = asked.join(broadcast_if_small(spread(rules)), "domain").where(
        (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    answers = held.groupBy("host", "fetched_at").agg(
        F.max_by(F.struct("domain", "action", "category", "since"), F.length("domain")).alias("rule"))
    return rows.join(spread(answers), ["host", "fetched_at"], "left").select(
        F.col("id").alias(id_column), "host", "fetched_at",
        F.coalesce(F.col("rule.action") == "block", F.lit(False)).alias("blocked"),
        "rule.domain", "rule.category", "rule.since")
