"""Conversations rebuilt from messages that quote each other.

Replies in mail and forums repeat what they answer, behind ``>`` marks, one mark for
each level. The quoted passages tell which message a reply answers. Here they are
matched with the messages they come from, which orders a topic by its replies, and then
they are taken out, since each text should be seen once in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.session import checkpointed

MARKS = r"^(\s*>)+"


def _normal(text: Column) -> Column:
    """Text as it is compared: lower case, single spaces."""
    return F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))


def _pieces(passage: str) -> Column:
    """What a passage is recognised by: all of it, and its paragraphs, lines and pairs of lines.

    Pairs tell messages apart that share single lines such as greetings.
    """
    some = lambda texts: F.filter(F.transform(texts, _normal), lambda text: text != "")
    lines = some(F.split(passage, "\n"))
    pairs = F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.concat_ws(" ", a, b))
    parts = F.array_distinct(F.concat(some(F.split(passage, r"\n\s*\n")), lines, pairs))
    piece = lambda whole: lambda text: F.struct(F.lit(whole).alias("whole"), F.sha2(text, 256).alias("hash"), F.length(text).alias("length"))
    return F.concat(F.transform(some(F.array(passage)), piece(True)), F.transform(parts, piece(False)))


def passages(messages: DataFrame) -> DataFrame:
    """Runs of lines of equal quote level: topic, message_id, sent, run, level and passage."""
    lines = messages.select("topic", "message_id", "sent", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("level", F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 0), "[^>]", "")))
    lines = lines.withColumn("line", F.when(F.col("level") > 0, F.regexp_replace("line", MARKS + " ?", "")).otherwise(F.col("line")))
    order = Window.partitionBy("topic", "message_id").orderBy("at")
    starts = (F.col("level") != F.lag("level", 1, -1).over(order)).cast("int")
    runs = lines.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    return runs.groupBy("topic", "message_id", "sent", "run", "level").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x["line"]), "\n").alias("passage"))


def conversations(messages: DataFrame) -> DataFrame:
    """Order messages by what they answer and remove their quotes.

    ``messages`` needs topic, message_id, sent (anything that orders a topic's messages),
    role and text. Returns a row for each message, sorted by topic, conversation_id,
    depth and sent:

    * conversation_id: the message that began it, message_id where nothing is answered
    * depth: how many replies lead here; parent_id: the message it answers, or null
    * n_quoted: its quoted passages, n_linked: those whose message was found
    * role, and text: what the message itself adds

    A passage belongs to the earliest message of its topic that wrote it, alone or
    between quotes. If none did, it is part of a message: each of its paragraphs, lines and
    pairs of lines counts for the earliest message that wrote it, and the message with most
    matching text is taken. A reply answers the latest message that it quotes at the first level.
    Rows that repeat a message_id within a topic count once, the smallest by sent, role
    and text. Rows without topic or message_id are left out; a null text is empty.
    """
    rest = F.struct("sent", "role", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    messages = (messages.where("topic is not null and message_id is not null").groupBy("topic", "message_id")
                .agg(F.min(rest).alias("m")).select("topic", "message_id", "m.*"))
    parts = checkpointed(passages(messages).withColumn("normal", _normal(F.col("passage"))))
    own = parts.where("level = 0").groupBy("topic", "message_id", "sent").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("run", "passage"))), lambda x: x["passage"]).alias("own"))
    own = own.withColumn("text", F.trim(F.array_join("own", "\n")))

    wrote = own.select("topic", "message_id", "sent", F.col("text").alias("passage")).union(
        parts.where("level = 0").select("topic", "message_id", "sent", "passage"))
    sources = (wrote.select("topic", "message_id", "sent", F.explode(_pieces("passage")).alias("piece")).select("*", "piece.*")
               .groupBy("topic", "whole", "hash").agg(F.min(F.struct("sent", "message_id")).alias("source")))
    quoted = parts.where("level > 0 and normal != ''").select(
        "topic", "message_id", "sent", "run", "level", F.explode(_pieces("passage")).alias("piece")).select("*", "piece.*")
    earlier = F.when(F.col("source") < F.struct("sent", "message_id"), F.col("source"))
    passage = ["topic", "message_id", "run", "level"]
    matched = (quoted.join(sources, ["topic", "whole", "hash"], "left").withColumn("source", earlier)
               .groupBy(*passage, "source").agg(F.max("whole").alias("whole"), F.sum("length").alias("length")))
    best = F.max(F.when(F.col("source").isNotNull(), F.struct("whole", "length", "source")))["source"]
    linked = matched.groupBy(*passage).agg(best.alias("source")).groupBy("topic", "message_id").agg(
        F.count("run").alias("n_quoted"), F.count("source").alias("n_linked"),
        F.max(F.when(F.col("level") == 1, F.col("source")))["message_id"].alias("parent_id"))

    replies = checkpointed(messages.select("topic", "message_id", "sent", "role").join(linked, ["topic", "message_id"], "left"))
    placed = _roots(replies)
    return (replies.join(placed, ["topic", "message_id"]).join(own.select("topic", "message_id", "text"), ["topic", "message_id"], "left")
            .select("topic", "conversation_id", "depth", "message_id", "parent_id", "sent", "role",
                    F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .orderBy("topic", "conversation_id", "depth", "sent", "message_id"))


def _roots(replies: DataFrame) -> DataFrame:
    """The first message above each one and the distance to it.

    Each pass doubles the steps taken by messages that have not arrived; the others rest.
    """
    columns = ["topic", "message_id", "up", "depth"]
    at = replies.select("topic", "message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    arrived, going = at.where("depth = 0"), at.where("depth > 0")
    while True:
        above = arrived.where("depth > 0").union(going).select("topic", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = checkpointed(going.join(above, ["topic", "up"], "left").select(
            "topic", "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))
        arrived, going = arrived.union(moved.where("not moved").select(columns)), moved.where("moved").select(columns)
        if going.isEmpty():
            return arrived.select("topic", "message_id", F.col("up").alias("conversation_id"), "depth")
