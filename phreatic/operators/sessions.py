"""Sessionize each feed's messages. A session is flushed once the feed has been inactive for the gap.

No step sorts all of a feed's messages. Time is bucketed into cells as wide as the gap, so all messages
in a cell belong to the same session and are pre-aggregated to one row before the shuffle. Cells are then
merged within fixed-size blocks. Only the partial sessions at block boundaries, at most two per block,
are merged per feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.clock import interval, time_bucket
from phreatic.operators.messages import accepted, explode_readings
from phreatic.operators.skew import with_running_aggregates

FEED_KEY = ("feed",)
BLOCK_BITS = 16

# Maps a column name to (per-message expression, aggregate function). The function must also merge partial aggregates.
Measures = Mapping[str, tuple[Column, Callable[[Column | str], Column]]]


def debounce_sessions(
    parsed: DataFrame, gap: timedelta | Column, by: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Return one row per session of accepted messages. A pause of exactly ``gap`` does not end a session.

    The columns are ``by``, ``started_at``, ``ended_at``, ``flushed_at`` and ``envelope_seq``. ``envelope_seq`` is
    the session's last envelope, which supersedes earlier ones even if malformed, or null if there is none.
    """
    measures = {
        "last": (F.when(F.col("kind") == "readings", F.struct("ts", "seq")), F.max)
    }
    return _merge_blocks(
        _aggregate_time_cells(parsed, interval(gap), by, measures),
        interval(gap),
        by,
        measures,
    ).drop("last")


def extend_sessions(
    sessions: DataFrame, parsed: DataFrame, gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge new, possibly out-of-order messages into existing ``sessions``, as in :func:`debounce_sessions`.

    Sessions have one column per entry in ``measures``, which must include ``last``, the session's last envelope.
    """
    gap_interval = interval(gap)
    first_block = _time_block(F.col("started_at"), gap_interval)
    # Explode each session to every block it spans, keeping its measures only in the first to avoid double counting.
    spans = sessions.withColumn(
        "block",
        F.explode(
            F.sequence(first_block, _time_block(F.col("ended_at"), gap_interval))
        ),
    )
    spans = spans.withColumns(
        {name: F.when(F.col("block") == first_block, F.col(name)) for name in measures}
    )
    cells = _aggregate_time_cells(parsed, gap_interval, FEED_KEY, measures)
    return _merge_blocks(
        cells.union(spans.select(*cells.columns)), gap_interval, FEED_KEY, measures
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta | Column, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) that are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    merge_cutoff = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    return (
        spans.withColumn("opens", F.col("started_at") > merge_cutoff)
        .withColumn("span_no", F.count_if("opens").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .drop("span_no")
    )


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_no``, the 1-based index of each session within its feed."""
    numbered = with_running_aggregates(
        sessions, FEED_KEY, ["started_at"], sums={"session_no": F.lit(1)}
    )
    return numbered.withColumn("session_no", F.col("session_no") + 1).drop("is_last")


def assign_sessions(
    messages: DataFrame, sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Add session columns to accepted messages using an equi-join on the time cell.

    A session has a message in every cell it spans, so exploding it yields no more rows than it has messages.
    Session length is unbounded, so cells are exploded block by block and never broadcast.
    """
    first_cell = time_bucket(F.col("started_at"), gap)
    last_cell = time_bucket(F.col("ended_at"), gap)
    blocks = F.sequence(
        F.shiftright(first_cell, BLOCK_BITS), F.shiftright(last_cell, BLOCK_BITS)
    )
    block_start = F.shiftleft("block", BLOCK_BITS)
    cells = F.sequence(
        F.greatest(first_cell, block_start),
        F.least(last_cell, block_start + (2**BLOCK_BITS - 1)),
    )
    session_cells = sessions.withColumn("block", F.explode(blocks)).withColumn(
        "cell", F.explode(cells)
    )
    bucketed_messages = messages.withColumn("cell", time_bucket(F.col("ts"), gap))
    return bucketed_messages.join(
        session_cells.hint("merge"), ["feed", "cell"], "left"
    ).drop("block", "cell")


def last_envelope_per_session(sessions: DataFrame) -> DataFrame:
    """Return the ``envelope_seq`` of each session's last envelope, with the session's ``flushed_at``."""
    return sessions.filter("envelope_seq IS NOT NULL").drop(
        "feed", "started_at", "ended_at"
    )


def get_delivered_readings(parsed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the readings of each session's last envelope, if well-formed, with ``flushed_at``."""
    return explode_readings(parsed).join(
        last_envelope_per_session(sessions), "envelope_seq"
    )


def get_delivered_envelopes(parsed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's last envelope, if well-formed, with ``flushed_at`` and ``payload``."""
    well_formed = parsed.filter("kind = 'readings' AND defect IS NULL")
    envelopes = well_formed.selectExpr(
        "seq AS envelope_seq", "feed", "payload"
    ).dropDuplicates(["envelope_seq"])
    return envelopes.join(last_envelope_per_session(sessions), "envelope_seq")


def rejects(parsed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rejected messages, deduplicated, with their ``reject_reason``."""
    candidates = parsed.filter(
        "kind = 'readings' OR defect IS NOT NULL"
    ).dropDuplicates(["seq"])
    return with_reject_reason(candidates, sessions).filter("reject_reason IS NOT NULL")


def with_reject_reason(parsed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to deduplicated messages: ``superseded``, the message's defect, or null.

    The last envelope of each session also gets the columns from :func:`last_envelope_per_session`.
    """
    last_envelopes = last_envelope_per_session(sessions).withColumnRenamed(
        "envelope_seq", "seq"
    )
    is_superseded = F.expr(
        "kind = 'readings' AND verdict = 'accepted' AND flushed_at IS NULL"
    )
    reason = F.when(is_superseded, "superseded").otherwise(F.col("defect"))
    return parsed.join(last_envelopes, "seq", "left").withColumn(
        "reject_reason", reason
    )


def _aggregate_time_cells(
    parsed: DataFrame, gap: Column, by: Sequence[str], measures: Measures
) -> DataFrame:
    agg_exprs = (
        agg_fn(value).alias(name) for name, (value, agg_fn) in measures.items()
    )
    cells = accepted(parsed).groupBy(*by, time_bucket(F.col("ts"), gap).alias("cell"))
    spans = cells.agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *agg_exprs
    )
    return spans.withColumn("block", F.shiftright("cell", BLOCK_BITS)).drop("cell")


def _merge_blocks(
    spans: DataFrame, gap: Column, by: Sequence[str], measures: Measures
) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name, (_, agg_fn) in measures.items()]
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    block_sessions = merge_spans(spans, [*by, "block"], gap, *agg_exprs)
    is_complete = _time_block(started_at - gap, gap) == _time_block(ended_at + gap, gap)
    keyed_sessions = block_sessions.withColumn("apart", F.when(is_complete, started_at))
    flush_cols = (
        (ended_at + gap).alias("flushed_at"),
        F.col("last.seq").alias("envelope_seq"),
    )
    return merge_spans(keyed_sessions, [*by, "apart"], gap, *agg_exprs).select(
        *by, started_at, ended_at, *flush_cols, *measures
    )


def _time_block(ts: Column, gap: Column) -> Column:
    return F.shiftright(time_bucket(ts, gap), BLOCK_BITS)
