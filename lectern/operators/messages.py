"""Queue messages: decoding bodies, projecting rows, dead letters.

A landed message has a body like ``Title{key=value, key=value}``.  Decoding is
a handful of regular-expression and higher-order array expressions, so it runs
in the JVM over whole partitions of the landing log, batch or streaming alike.

Grammar: the title is the text before the first ``{``; the content runs from
there to the first ``}`` of the body and is empty if that stands before the ``{``.  Content splits on comma-plus-space and every piece must
hold exactly one ``=``.  Keys and values are stripped of white space, quotes
stay, and the last of a repeated key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.charclass import space_chars
from lectern.functions.parse import (
    INT_PATTERN,
    epoch_ms_to_timestamp,
    is_int_text,
    is_weight_text,
    parse_weight,
    seconds_between,
)

ELEMENT_QUEUE = "element"
ACTIVITY_QUEUE = "activities"
QUEUES = (ELEMENT_QUEUE, ACTIVITY_QUEUE)

# Messages whose broker send time is this far before arrival count as late.
LATE_SECONDS = 600


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(space_chars()))


def _piece_keys(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: _strip(F.substring_index(p, "=", 1)))


def _piece_values(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: _strip(F.substring_index(p, "=", -1)))


def _fields_map(keys: Column, vals: Column) -> Column:
    """Map of keys to values, the last value of a repeated key winning.

    ``keys`` and ``vals`` should be plain column references, so that the
    stripping that produced them is not repeated inside the lambda.
    """
    distinct_keys = F.array_distinct(keys)
    last_vals = F.transform(
        distinct_keys,
        lambda k: F.element_at(vals, F.size(keys) - F.array_position(F.reverse(keys), k).cast("int") + 1),
    )
    return F.map_from_arrays(distinct_keys, last_vals)


def _content_pieces(body: Column) -> Column:
    """The content between the braces, split on comma-plus-space."""
    open_at, close_at = F.instr(body, "{"), F.instr(body, "}")
    return F.split(body.substr(open_at + 1, F.greatest(close_at - open_at - 1, F.lit(0))), ", ", -1)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``message_id, queue, frame, received_at, title, fields, ok, reason`` per landed row.

    ERROR frames get reason ``error_frame``; a body without ``{`` or without
    ``}`` gets ``no_braces``; a piece without exactly one ``=`` (an empty
    content is one empty piece) gets ``bad_field``.  ``keep`` names further
    input columns to carry along.

    The decoded columns leave through a one-row ``inline`` generator.  Filters
    on them cannot be pushed beneath it, so each row's field map is built
    once, however many later expressions read it.
    """
    body = F.col("body")
    braced = (F.instr(body, "{") > 0) & (F.instr(body, "}") > 0)
    pieces = _content_pieces(body)
    well_formed = F.forall(pieces, lambda p: F.size(F.split(p, "=", -1)) == 2)
    reason = (
        F.when(F.col("frame") == "ERROR", F.lit("error_frame"))
        .when(~F.coalesce(braced, F.lit(False)), F.lit("no_braces"))
        .when(~well_formed, F.lit("bad_field"))
    )
    staged = messages.select(
        "message_id", "queue", "frame", "received_at", *keep,
        reason.alias("reason"), F.substring_index(body, "{", 1).alias("_title"), pieces.alias("_pieces"),
    ).select(
        "*", _piece_keys(F.col("_pieces")).alias("_keys"), _piece_values(F.col("_pieces")).alias("_vals")
    )
    ok = F.col("reason").isNull()
    decoded = F.struct(
        F.when(ok, F.col("_title")).alias("title"),
        F.when(ok, _fields_map(F.col("_keys"), F.col("_vals"))).alias("fields"),
        ok.alias("ok"),
        F.col("reason").alias("reason"),
    )
    return staged.select(
        "message_id", "queue", "frame", "received_at", *keep, F.inline(F.array(decoded))
    )


def repair_fields(decoded: DataFrame) -> DataFrame:
    """Reads ``bad_field`` rows again, taking ', ' and '=' inside a value as part of it.

    ``decoded`` must have ``body``; the columns stay.  A piece without ``=``
    continues the value before it, and a piece with several is split at its first.
    Where the first piece has none there is no value to continue, and the row
    stays as it is.
    """
    rows = decoded.where(F.col("reason") == "bad_field").withColumn("_pieces", _content_pieces(F.col("body")))
    places = F.filter(F.sequence(F.lit(1), F.size("_pieces")), lambda i: F.contains(F.element_at("_pieces", i), F.lit("=")))
    rows = rows.withColumn("_starts", places)
    end = F.size("_pieces") + 1

    def field(start: Column, n: Column) -> Column:
        following = F.coalesce(F.get("_starts", n + 1), end)
        return F.array_join(F.slice("_pieces", start, following - start), ", ")

    rows = rows.withColumn("_fields", F.transform("_starts", field))
    rows = rows.withColumn("_keys", _piece_keys(F.col("_fields"))).withColumn(
        "_vals", F.transform("_fields", lambda f: _strip(f.substr(F.instr(f, "=") + 1, F.length(f))))
    )
    found = F.coalesce(F.get("_starts", F.lit(0)) == 1, F.lit(False))
    repaired = {
        "title": F.when(found, F.substring_index("body", "{", 1)),
        "fields": F.when(found, _fields_map(F.col("_keys"), F.col("_vals"))),
        "ok": found,
        "reason": F.when(~found, F.col("reason")),
    }
    return rows.select(*[repaired[c].alias(c) if c in repaired else c for c in decoded.columns])


def _field(name: str) -> Column:
    return F.col("fields").getItem(name)


def _present_and_bad(value: Column, good: Column) -> Column:
    return value.isNotNull() & ~F.coalesce(good, F.lit(False))


def catalog_bad_value() -> Column:
    """A present catalog id that is not an integer."""
    return _present_and_bad(_field("element"), is_int_text(_field("element")))


def rating_bad_value() -> Column:
    """A present book or user id that is not an integer, or a weight that is not a number."""
    return (
        _present_and_bad(_field("element"), is_int_text(_field("element")))
        | _present_and_bad(_field("userId"), is_int_text(_field("userId")))
        | _present_and_bad(_field("weight"), is_weight_text(_field("weight")))
    )


def catalog_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``message_id, received_at, id, title, tags`` of accepted catalog-queue messages.

    The queue decides the row type.  Tags lose all leading and trailing
    double quotes; a present non-integer id rejects the message.  ``keep`` names
    further columns to carry along.
    """
    rows = decoded.where(F.col("ok") & (F.col("queue") == ELEMENT_QUEUE))
    return rows.where(~catalog_bad_value()).select(
        "message_id",
        "received_at",
        _field("element").try_cast("bigint").alias("id"),
        _field("name").alias("title"),
        F.regexp_replace(_field("tagsString"), r'^"+|"+$', "").alias("tags"),
        *keep,
    )


def rating_rows(decoded: DataFrame) -> DataFrame:
    """``message_id, received_at, book_id, user_id, rating, status`` of accepted activity messages.

    Only ``weight`` is read as the rating (``NaN`` gives null) and status is
    always null; present values of the wrong form reject the message.
    """
    rows = decoded.where(F.col("ok") & (F.col("queue") == ACTIVITY_QUEUE))
    return rows.where(~rating_bad_value()).select(
        "message_id",
        "received_at",
        _field("element").try_cast("bigint").alias("book_id"),
        _field("userId").try_cast("bigint").alias("user_id"),
        parse_weight(_field("weight")).alias("rating"),
        F.lit(None).cast("string").alias("status"),
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Undecodable rows with their reason, plus decoded rows rejected for a bad value.

    ``decoded`` must carry ``body`` (``decode_messages(..., keep=("body",))``).
    """
    bad_value = (
        F.col("ok")
        & (
            ((F.col("queue") == ELEMENT_QUEUE) & catalog_bad_value())
            | ((F.col("queue") == ACTIVITY_QUEUE) & rating_bad_value())
        )
    )
    reason = F.when(~F.col("ok"), F.col("reason")).when(bad_value, F.lit("bad_value"))
    return decoded.select(
        "message_id", "queue", "frame", "body", "received_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def key_profile(decoded: DataFrame) -> DataFrame:
    """Per queue and field key: messages carrying it, numeric values, an example value."""
    pairs = decoded.where(F.col("ok")).select(
        "queue", "received_at", F.explode("fields").alias("key", "value")
    )
    return pairs.groupBy("queue", "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").rlike(INT_PATTERN), 1)).alias("numeric"),
        F.min_by("value", F.col("received_at")).alias("example"),
    )


def delivery_latency(messages: DataFrame) -> DataFrame:
    """MESSAGE rows with a known arrival and broker send time, with their latency."""
    sent = epoch_ms_to_timestamp(F.col("headers").getItem("timestamp"))
    rows = messages.where((F.col("frame") == "MESSAGE") & F.col("received_at").isNotNull()).select(
        "message_id",
        "queue",
        sent.alias("sent_at"),
        "received_at",
        F.coalesce(F.col("headers").getItem("redelivered") == "true", F.lit(False)).alias("redelivered"),
    )
    return rows.where(F.col("sent_at").isNotNull()).withColumn(
        "latency_seconds", seconds_between(F.col("received_at"), F.col("sent_at"))
    )


def late_messages(messages: DataFrame, threshold_seconds: float = LATE_SECONDS) -> DataFrame:
    """Rows that arrived more than ``threshold_seconds`` after the broker sent them."""
    return delivery_latency(messages).where(F.col("latency_seconds") > threshold_seconds).select(
        "message_id", "queue", "sent_at", "received_at", "latency_seconds", "redelivered"
    )
