"""Format chat logs as training text by replaying events into final messages and rendering them with a loss mask.

A log has one row per event, with `conv_id`, the target `turn`, a `sequence` number, `kind`, `role` and `text`.

    message     starts a message from `role` at that turn, with `text` as its initial content
    delta       appends `text` to the turn's latest message
    edit        replaces that message's text
    regenerate  also replaces the text; subsequent deltas belong to the new attempt
    delete      removes that message

Each message is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. In roles and texts, every `<|` (and `<\\|`, and so
on) is escaped by inserting a backslash. This prevents marker injection and is reversible.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
# Conversations are replayed and rendered in parts of this many turns, to spread very long ones across tasks.
TURNS_PER_PART = 64
PART_KEY = ["conv_id", "part"]
# A segment (one output row) ends with the message that crosses a multiple of this many characters.
SEGMENT_CHARS = 1 << 20
EVENT_COLUMNS = dict(
    conv_id="long",
    turn="long",
    sequence="long",
    kind="string",
    role="string",
    text="string",
)
MESSAGE_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)


def format_conversations(events: DataFrame) -> DataFrame:
    """Render each conversation as `text`, with `loss_spans` giving the code point ranges of the assistant's text.

    A conversation is returned as rows of whole messages, to be concatenated in `part` and `segment` order; a typical
    one fits in a single row. Messages are ordered by `turn` and events by `sequence`, both with nulls last and ties
    broken by kind, role and text. A null role or text is treated as empty. Identical events with a non-null sequence
    number are deduplicated. An update with no open message starts one, and unknown event kinds are ignored. A
    conversation with no remaining messages produces no rows. Uses one shuffle and no Python UDFs, and only a single
    message must fit in memory.
    """
    return format_parts(
        repartition_by_part(
            events.select(
                *[
                    F.col(name).cast(data_type)
                    for name, data_type in EVENT_COLUMNS.items()
                ]
            )
        )
    )


def repartition_by_part(df: DataFrame) -> DataFrame:
    """Derive a `part` column from `turn` and repartition by conversation and part."""
    part = F.coalesce(
        F.call_function("div", F.col("turn").cast("long"), F.lit(TURNS_PER_PART)),
        F.lit((1 << 63) - 1),
    )
    return df.withColumn("part", part).repartition(*PART_KEY)


def format_parts(events: DataFrame) -> DataFrame:
    """Like `format_conversations`, but skips the shuffle for events already partitioned by `repartition_by_part`."""
    return _render_messages(
        _replay_events(
            events.fillna("", ["role", "text"]).where(F.col("kind").isin(*EVENT_KINDS))
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_messages(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each message in rendered text."""
    for role, body in MESSAGE_PATTERN.findall(text):
        yield re.sub(
            r"\\(.)",
            lambda match: "\n" if match[1] == "n" else match[1],
            unescape(role),
        ), unescape(body)


def _replay_events(events: DataFrame) -> DataFrame:
    """Return the final `role` and `text` of each message, with `message` numbering them within each part."""
    fields = ["turn", "sequence", "kind", "role", "text"]
    kind = F.col("kind")
    event_window = Window.partitionBy(*PART_KEY).orderBy(*map(F.asc_nulls_last, fields))
    event = F.struct(*fields)
    previous = F.col("previous")
    deduplicated = events.withColumn("previous", F.lag(event).over(event_window))
    deduplicated = deduplicated.where(
        F.col("sequence").isNull() | ~event.eqNullSafe(previous)
    )

    has_open_message = (
        previous.isNotNull()
        & previous["turn"].eqNullSafe(F.col("turn"))
        & (previous["kind"] != "delete")
    )
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    message_number = F.count_if((kind == "message") | ~has_open_message).over(
        running_window
    )
    position = F.row_number().over(running_window)
    numbered = deduplicated.withColumns(
        {"message": message_number, "position": position}
    )

    steps = F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
        "steps"
    )
    last_reset_position = F.max(
        F.when(kind != "delta", F.col("position")).otherwise(0)
    ).alias("restart")
    messages = numbered.groupBy(*PART_KEY, "message").agg(
        steps, last_reset_position, F.bool_or(kind == "delete").alias("is_deleted")
    )
    final_steps = F.filter("steps", lambda step: step["position"] >= F.col("restart"))
    role = F.col("steps")[0]["role"].alias("role")
    text = F.array_join(final_steps["text"], "").alias("text")
    return messages.where(~F.col("is_deleted")).select(*PART_KEY, "message", role, text)


def _render_messages(messages: DataFrame) -> DataFrame:
    # A newline terminates the role, so newlines within it must be escaped.
    role = F.replace(
        F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")
    )
    escaped = messages.withColumn("body", escape(F.col("text")))
    rendered = escaped.withColumn(
        "text",
        F.concat(F.lit(START), escape(role), F.lit("\n"), "body", F.lit(f"{END}\n")),
    )
    n_trained = (
        F.when(F.col("role") == TRAINED_ROLE, F.length("body"))
        .otherwise(0)
        .alias("n_trained")
    )
    with_sizes = rendered.select(
        *PART_KEY, "message", "text", F.length("text").alias("size"), n_trained
    )
    end_offset = F.sum("size").over(Window.partitionBy(*PART_KEY).orderBy("message"))
    with_offsets = with_sizes.withColumn("end", end_offset).withColumn(
        "start", F.col("end") - F.col("size")
    )

    def to_loss_span(message: Column) -> Column:
        body_end = message["end"] - F.col("origin") - len(f"{END}\n")
        return F.struct(
            (body_end - message["n_trained"]).alias("start"), body_end.alias("end")
        )

    segments = with_offsets.groupBy(
        *PART_KEY, F.floor(F.col("start") / SEGMENT_CHARS).alias("segment")
    ).agg(
        F.sort_array(F.collect_list(F.struct("end", "n_trained", "text"))).alias("own"),
        F.min("start").alias("origin"),
    )
    loss_spans = F.transform(
        F.filter("own", lambda message: message["n_trained"] > 0), to_loss_span
    )
    return segments.select(
        *PART_KEY,
        "segment",
        F.array_join("own.text", "").alias("text"),
        loss_spans.alias("loss_spans"),
    )
