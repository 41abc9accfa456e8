"""Point-in-time filtering of captures against URL blocklists and allowlists.

A list is a timestamped change log. Each change opens a validity interval that the entry's next
change closes. For the as-of join, captures and changes are range-partitioned and sorted together by
entry and time, and a running count of the changes assigns each capture to its interval. A capture
therefore joins to one interval per entry instead of the entry's full history, and hot hosts or
entries do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_union,
    col,
    concat_ws,
    explode,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    sequence,
    size,
    struct,
    when,
)

from wardlens.llm.addresses import parse_url_parts
from wardlens.operators.ranking import running_totals
from wardlens.runtime import broadcast_if_small, checkpoint

# In ascending precedence, to break ties between changes with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")
NUMERIC_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert ``(pattern, action, category, effective_at)`` changes into validity intervals.

    A pattern is a host, which also matches its subdomains, with an optional path, which also
    matches its subpaths. A pattern with a query requires an exact path match: a single parameter
    matches anywhere in the query, while multiple parameters must match the whole query. An action
    is ``block``, ``allow`` or ``remove``. Returns ``entry`` (the canonical pattern), ``version``,
    ``action``, ``category``, ``valid_from`` and ``valid_to`` (exclusive, null while still open).

    Changes without a host, a timestamp or a known action are ignored. Timestamp ties are broken by
    action (``block``, then ``allow``, then ``remove``) and then by the greatest category.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    parsed = changes.select(
        *parse_url_parts("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        struct(precedence.alias("precedence"), "action", "category").alias("change"),
    )
    entry = _entry_key(col("labels"), col("segments"), array_join("parameters", "&"))
    deduplicated = (
        parsed.where(
            "size(labels) > 0 AND valid_from IS NOT NULL AND change.precedence > 0"
        )
        .groupBy(entry.alias("entry"), "valid_from")
        .agg(F.max("change").alias("change"), lit(1).alias("n"))
    )
    numbered = checkpoint(
        running_totals(deduplicated, ["entry"], ["valid_from"], ["n"])
    )
    version = col("n_before") + 1
    starts = numbered.select(
        "entry",
        version.alias("version"),
        "change.action",
        "change.category",
        "valid_from",
    )
    ends = numbered.select(
        "entry", (version - 1).alias("version"), col("valid_from").alias("valid_to")
    )
    return starts.join(ends, ["entry", "version"], "left")


def classify_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each ``(page_id, url, fetched_at)`` row by the entries active at its fetch time.

    Returns those columns, ``host``, ``blocked`` and the best-matching interval: ``entry``,
    ``action``, ``category``, ``valid_from`` and ``valid_to``. Matches are ranked by longest host,
    then longest path, then longest query, so a section of a blocked site can be allowed. URLs of
    any length are compared in the canonical form of :func:`wardlens.llm.addresses.parse_url_parts`;
    scheme, user, port and fragment are ignored.

    A capture without a host, a fetch time or an active entry is not blocked and has a null
    interval. Duplicate rows are classified independently. Other columns are ignored, an empty list
    blocks nothing, and empty ``captures`` produce an empty result.
    """
    intervals = checkpoint(build_validity_intervals(changes))
    parsed = checkpoint(
        captures.select(
            "page_id",
            "url",
            "fetched_at",
            *parse_url_parts("url"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    active = _as_of_join(_match_list_entries(parsed, intervals), intervals).where(
        "action != 'remove'"
    )
    interval = struct("entry", "action", "category", "valid_from", "valid_to")
    best_matches = active.groupBy("serial").agg(
        max_by(interval, "depth").alias("interval")
    )
    return parsed.join(best_matches, "serial", "left").select(
        "page_id",
        "url",
        "fetched_at",
        nullif(array_join("labels", "."), lit("")).alias("host"),
        col("interval.action").eqNullSafe("block").alias("blocked"),
        "interval.*",
    )


def _match_list_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and list entry matching its URL, regardless of validity period."""
    entries = intervals.where("version = 1").select("entry")
    max_depths = entries.select(*parse_url_parts("entry")).agg(
        F.max(size("labels")), F.max(size("segments"))
    )
    max_labels, max_segments = (lit(depth or 0) for depth in max_depths.first())
    n_labels = size("labels")
    is_ip_address = array_join("labels", ".").rlike(NUMERIC_HOST_PATTERN)
    host_depths = when(is_ip_address, array(n_labels)).otherwise(
        sequence(lit(1), least(n_labels, max_labels))
    )
    path_depths = sequence(lit(0), least(size("segments"), max_segments))
    host = F.slice("labels", n_labels - col("host_depth") + 1, col("host_depth"))
    path = F.slice("segments", 1, col("path_depth"))
    query_keys = array_union(
        array(lit(""), array_join("parameters", "&")), "parameters"
    )
    queries = when(col("path_depth") == size("segments"), query_keys).otherwise(
        lit([""])
    )
    return (
        captures.where("size(labels) > 0 AND fetched_at IS NOT NULL")
        .withColumn("host_depth", explode(host_depths))
        .withColumn("path_depth", explode(path_depths))
        .withColumn("query", explode(queries))
        .select(
            "serial",
            _entry_key(host, path, col("query")).alias("entry"),
            col("fetched_at").cast("timestamp").alias("at"),
            struct("host_depth", "path_depth", length("query"), "query").alias("depth"),
        )
        .join(broadcast_if_small(entries), "entry", "left_semi")
    )


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each match to the interval of its ``entry`` that contains its timestamp ``at``."""
    starts = intervals.select(
        "entry", col("valid_from").alias("at"), lit(1).alias("opens")
    )
    timeline = matches.withColumn("opens", lit(0)).unionByName(
        starts, allowMissingColumns=True
    )
    # Interval starts have a null serial, so they sort before matches with the same timestamp.
    counted = running_totals(timeline, ["entry"], ["at", "serial"], ["opens"]).where(
        "opens = 0"
    )
    versioned = counted.select(*matches.columns, col("opens_before").alias("version"))
    return versioned.join(broadcast_if_small(intervals), ["entry", "version"])


def _entry_key(labels: Column, segments: Column, query: Column) -> Column:
    host_and_path = concat_ws("/", array_join(labels, "."), segments)
    return concat_ws("?", host_and_path, nullif(query, lit("")))
