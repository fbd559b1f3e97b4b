"""Messenger metrics: received messages, reply times and the conversation graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.functions.clock import epoch_seconds, second_of_day, time_at
from feedgauge.operators.slices import USER_DAY_KEY, count_received_messages
from feedgauge.operators.waits import compute_daily_wait_stats
from feedgauge.primitives.as_of import match_as_of
from feedgauge.primitives.components import with_connected_components
from feedgauge.primitives.reshape import union_by_name
from feedgauge.sources.scratch import materialize


def aggregate_receiver_days(messages: DataFrame) -> DataFrame:
    """Return received-message counts per day and receiver, with an ``also_sent`` flag."""
    senders = messages.select(
        "event_date",
        F.col("user_id").alias("receiver_id"),
        F.lit(True).alias("also_sent"),
    ).distinct()
    return (
        count_received_messages(messages)
        .join(senders, ["event_date", "receiver_id"], "left")
        .fillna(False, ["also_sent"])
    )


def reconcile_messages(messages: DataFrame) -> DataFrame:
    """Reconcile daily sent-message counts with the received counts in the slice table.

    The slice table counts a message once per attribute set under which its receiver sent anything
    that day: never for a receiver who sent nothing, and twice for one who sent from two devices.
    """
    received = F.col("received")
    credits = F.col("credits")
    received_counts = messages.groupBy(
        "event_date", F.col("receiver_id").alias("user_id")
    ).agg(F.count("receiver_id").alias("received"))
    sender_attribute_sets = (
        messages.select(*USER_DAY_KEY).distinct().withColumn("credits", F.lit(1))
    )
    return (
        union_by_name(received_counts, sender_attribute_sets)
        .groupBy("event_date", "user_id")
        .agg(
            sum_or_zero(received).alias("received"),
            sum_or_zero(credits).alias("credits"),
        )
        .groupBy("event_date")
        .agg(
            sum_or_zero(received).alias("sent"),
            sum_or_zero(received, credits == 0).alias("uncredited"),
            F.count_if((received > 0) & (credits == 0)).alias("silent_receivers"),
            sum_or_zero(received * (credits - 1), credits > 1).alias("overcredited"),
            sum_or_zero(received * credits).alias("credited"),
        )
    )


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Compute the daily message count, reply rate and median reply time.

    Messages to oneself are excluded, and a reply must be sent in a later second than the message.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    sent_at = F.col("sent_at")
    one_second = F.expr("INTERVAL 1 SECOND")

    def build_event(
        initiator: Column, responder: Column, time: Column, is_probe: bool
    ) -> Column:
        return F.struct(
            initiator.alias("asker"),
            responder.alias("answerer"),
            time.alias("time"),
            F.lit(is_probe).alias("asks"),
        )

    message_event = build_event(sender, receiver, sent_at + one_second, is_probe=True)
    reply_event = build_event(receiver, sender, sent_at, is_probe=False)
    events = (
        messages.filter(sender != receiver)
        .withColumn("sent_at", time_at(F.col("event_date"), second_of_day()))
        .select(F.inline(F.array(message_event, reply_event)))
        .withColumn("mark", F.when(~F.col("asks"), F.col("time")))
    )
    messages_with_reply_time = match_as_of(
        events, ["asker", "answerer"], ahead=True
    ).withColumn("sent_at", F.col("time") - one_second)
    reply_seconds = epoch_seconds(F.col("mark")) - epoch_seconds(sent_at)
    return compute_daily_wait_stats(
        messages_with_reply_time, sent_at, reply_seconds, F.col("askers")
    ).select(
        "event_date",
        F.col("events").alias("messages"),
        F.col("ended").alias("answered"),
        (F.col("ended") / F.col("events")).alias("answered_share"),
        F.col("median_wait").alias("median_seconds"),
    )


def find_conversation_components(messages: DataFrame) -> DataFrame:
    """Return each sender's and receiver's connected component and degree (``partners``) in the
    graph of two-way conversations."""
    sender = F.col("user_id")
    receiver = F.coalesce("receiver_id", sender)
    edges = materialize(
        messages.groupBy(
            F.least(sender, receiver).alias("a"),
            F.greatest(sender, receiver).alias("b"),
        ).agg(
            (F.bool_or(sender < receiver) & F.bool_or(sender > receiver)).alias(
                "two_way"
            )
        )
    )
    nodes = (
        edges.select(F.explode(F.array("a", "b")).alias("node"), "two_way")
        .groupBy("node")
        .agg(F.count_if("two_way").alias("partners"))
    )
    return with_connected_components(
        nodes, edges.filter("two_way").select("a", "b")
    ).select(
        F.col("node").alias("user_id"), "component_id", "component_size", "partners"
    )
