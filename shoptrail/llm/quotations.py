"""Build chat transcripts from threads with quoted replies, using only DataFrame functions.

Messages are rows of ``conv_id, turn, role, text``. A line that starts with ``>`` quotes the parent message, ``>>``
quotes the grandparent, and so on. Quotes are used to reconstruct the reply tree and are then stripped, and each
reply is ordered after its parent. The reply tree is built from hashes alone, and no step collects an entire
conversation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import join_attributes, text_or_empty
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import with_next
from shoptrail.sources.scratch import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX = r"^[ \t]*>[ \t>]*"
_RARE_LINE_ENDS = "\r\x0b\x0c\x85\u2028\u2029"
# Matches the end of an attribution line before a quote, such as "On Monday, Kim wrote:". Starting the pattern with a
# literal lets the regex engine search without examining every character.
_ATTRIBUTION_END = r"wrote:(?<=\bwrote:)[ \t]*\n+(?=[ \t]*>)"
_SENTENCE_END = r"[.!?](?!\S)"
# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))"
# Shorter passages, such as "thanks", are too common to identify the source message.
_MIN_PASSAGE_LENGTH = 8
_SLICE_BITS = 12


def _split_lines(text: Column) -> Column:
    """Split text into lines, dropping attribution lines and any empty lines between them and their quotes."""
    has_rare_endings = reduce(or_, map(text.contains, _RARE_LINE_ENDS))
    normalized = F.concat(
        F.when(has_rare_endings, F.regexp_replace(text, r"\R", "\n")).otherwise(text),
        F.lit("\n"),
    )
    # Each part ends with a partial line: the start of an attribution, or the empty string after the appended newline.
    parts = F.transform(
        F.split(normalized, _ATTRIBUTION_END), lambda part: F.split(part, "\n")
    )
    return F.flatten(
        F.transform(parts, lambda lines: F.slice(lines, 1, F.size(lines) - 1))
    )


def parse_quote_blocks(text: Column) -> Column:
    """Parse text into an array of ``level, lines``: consecutive lines at the same quote level, with markers removed."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("content"),
        )

    def group_into_blocks(lines: Column) -> Column:
        def build_block(start: Column, next_start: Column) -> Column:
            block_lines = F.slice(
                lines, start + 1, F.coalesce(next_start, F.size(lines)) - start
            )["content"]
            return F.struct(
                lines[start]["level"].alias("level"), block_lines.alias("lines")
            )

        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        starts = F.filter(
            indices,
            lambda index: ~lines[index]["level"].eqNullSafe(
                F.get(lines, index - 1)["level"]
            ),
        )
        return F.zip_with(starts, F.slice(starts, 2, F.size(lines)), build_block)

    # Transforming a one-element array parses the lines only once, however often they are referenced.
    return F.transform(
        F.array(F.transform(_split_lines(text), parse_line)), group_into_blocks
    )[0]


def _hash_passages(text: Column) -> Column:
    """Hash the lines and sentences of a text into an array of ``level, passage, length``.

    Hashing both lets a quote match even if it was truncated or rewrapped.
    """

    def normalize_line(line: Column) -> Column:
        fragments = F.split(F.lower(line), _SENTENCE_END)
        return F.transform(
            fragments,
            lambda fragment: F.trim(
                F.regexp_replace(fragment, _IRREGULAR_SEPARATOR, " ")
            ),
        )

    def hash_block(block: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            level = block["level"].alias("level")
            return F.struct(
                level,
                F.xxhash64(passage).alias("passage"),
                F.length(passage).alias("length"),
            )

        lines = F.transform(
            block["lines"], lambda line: F.array_join(F.array_remove(line, ""), " ")
        )
        delimited_lines = F.array_remove(
            F.transform(block["lines"], lambda line: F.array_join(line, ".")), ""
        )
        sentences = F.transform(
            F.split(F.array_join(delimited_lines, " "), r"\."),
            lambda sentence: F.trim(sentence),
        )
        return F.transform(F.array_union(lines, sentences), hash_passage)

    # Normalize each line once into fragments, then rebuild both lines and sentences from those fragments.
    blocks = F.transform(
        parse_quote_blocks(text),
        lambda b: b.withField("lines", F.transform(b["lines"], normalize_line)),
    )
    return F.filter(
        F.flatten(F.transform(blocks, hash_block)),
        lambda passage: passage["length"] >= _MIN_PASSAGE_LENGTH,
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing blank lines."""
    unquoted_lines = F.filter(
        _split_lines(text), lambda line: ~line.rlike(_QUOTE_PREFIX)
    )
    return F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\n"))


def _message_key() -> Column:
    return F.struct(
        "conv_id", "turn", "role", F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("message")


def _assign_message_ids(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign an ``id`` that increases within each conversation.

    Range partitioning spreads a long conversation across multiple tasks.
    """
    hashed = messages.select(
        _message_key(), _hash_passages(text_or_empty()).alias("passages")
    )
    deduplicated = hashed.groupBy("message").agg(
        F.count("*").alias("copies"), F.first("passages").alias("passages")
    )
    sort_keys = ["message.conv_id", F.col("message.turn").isNull(), "message"]
    ordered = deduplicated.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(
        ordered.select(
            "*", "message.conv_id", F.monotonically_increasing_id().alias("id")
        )
    )


def _find_quoted_messages(indexed: DataFrame) -> DataFrame:
    """Return ``id, level, original``: per message and quote level, the earlier message with the most matching text."""
    passages = indexed.select("conv_id", "id", F.inline("passages"))
    originals = (
        passages.filter(F.col("level") == 0)
        .groupBy("conv_id", "passage")
        .agg(F.min("id").alias("original"))
    )
    quotes = passages.filter(F.col("level") > 0)
    return (
        join_attributes(
            quotes,
            originals,
            {"conv_id": F.col("conv_id"), "passage": F.col("passage")},
            "inner",
        )
        .filter(F.col("original") < F.col("id"))
        .groupBy("id", "level", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("id", "level")
        .agg(F.max(F.struct("length", "original"))["original"].alias("original"))
    )


def _with_previous_id(df: DataFrame, key: str) -> DataFrame:
    """Return ``key, id, previous``, where ``previous`` is the preceding ID with the same key."""
    negated_ids = df.select(key, (-F.col("id")).alias("back"))
    linked = with_next(negated_ids, [key], ["back"], F.shiftright("back", _SLICE_BITS))
    return linked.select(
        key, (-F.col("back")).alias("id"), (-F.col("next.back")).alias("previous")
    )


def _resolve_parents(indexed: DataFrame) -> DataFrame:
    """Return ``id, parent, link``, preferring a direct quote, then a nested quote, then the previous turn."""
    level_window = Window.partitionBy("id").orderBy("level")
    quoted = _find_quoted_messages(indexed).withColumn(
        "outer", F.lag("original").over(level_window)
    )
    outer_id = F.col("outer")
    quote_links = quoted.filter(
        outer_id.isNull() | (F.col("original") < outer_id)
    ).select(
        F.coalesce(outer_id, "id").alias("id"),
        F.when(outer_id.isNull(), 2).otherwise(1).alias("strength"),
        F.col("original").alias("parent"),
    )
    turn_links = _with_previous_id(indexed, "conv_id").selectExpr(
        "id", "0 AS strength", "previous AS parent"
    )
    best_links = (
        quote_links.union(turn_links)
        .groupBy("id")
        .agg(F.max(F.struct("strength", "parent")).alias("best"))
    )
    link_type = F.when(
        F.col("best.parent").isNotNull(),
        F.lit(["turn", "nested", "quote"])[F.col("best.strength")],
    )
    return best_links.select("id", "best.parent", link_type.alias("link"))


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build a depth-first Euler tour as a linked list: step ``2 * id`` enters a message and ``2 * id + 1`` exits it."""
    siblings = _with_previous_id(
        tree.filter(F.col("parent").isNotNull()), "parent"
    ).drop("parent")
    last_children = tree.groupBy(F.col("parent").alias("id")).agg(
        F.max("id").alias("child")
    )
    nodes = tree.join(siblings, "id", "left").join(last_children, "id", "left")

    def build_step(
        step_id: Column, predecessor: Column, position_delta: int, depth_delta: int
    ) -> Column:
        deltas = F.lit(position_delta).cast("long").alias("position"), F.lit(
            depth_delta
        ).cast("long").alias("depth")
        return F.struct(step_id.alias("step"), predecessor.alias("back"), *deltas)

    entry_id = 2 * F.col("id")
    entry_step = build_step(
        entry_id, F.coalesce(2 * F.col("previous") + 1, 2 * F.col("parent")), 1, 1
    )
    exit_step = build_step(
        entry_id + 1, F.coalesce(2 * F.col("child") + 1, entry_id), 0, -1
    )
    return nodes.select("messages", F.inline(F.array(entry_step, exit_step)))


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """Compute ``id, position, depth`` from ``id, parent, messages``, where ``messages`` is the size of the tree.

    Uses pointer doubling to compute prefix sums over the Euler tour (Tarjan and Vishkin, 1985). A conversation of
    n messages takes log2(2n) joins and is then excluded from later iterations. No two steps share a predecessor,
    so there are no hot join keys.
    """
    max_messages = tree.agg(F.max("messages")).first()[0] or 1
    steps = materialize(_build_euler_tour(tree))
    stride = 1
    finished = []
    while stride < 2 * max_messages:
        predecessors = steps.select(
            F.col("step").alias("target"),
            F.struct("back", "position", "depth").alias("earlier"),
        )
        # Give each completed step a unique, non-matching join key to avoid skew: nulls would all go to one task.
        joined = steps.join(
            predecessors,
            F.coalesce("back", -1 - F.col("step")) == F.col("target"),
            "left",
        )
        sums = (
            (F.col(name) + F.coalesce(f"earlier.{name}", F.lit(0))).alias(name)
            for name in ("position", "depth")
        )
        steps = materialize(joined.select("messages", "step", "earlier.back", *sums))
        stride = 2 * stride
        finished.append(steps.filter(2 * F.col("messages") <= stride))
        steps = steps.filter(2 * F.col("messages") > stride)
    entry_steps = reduce(DataFrame.union, finished).filter(F.col("step") % 2 == 0)
    return entry_steps.selectExpr(
        "step div 2 AS id", "position - 1 AS position", "depth - 1 AS depth"
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and compute its position in the conversation's reply tree.

    Returns ``conv_id, turn, role, text, copies, position, depth, reply_to, link``; other input columns are dropped.
    ``position`` is the zero-based depth-first index, with siblings ordered by turn, and ``reply_to`` is the parent's
    position. ``link`` records how the parent was resolved: from the message's own ``quote``, from a ``nested`` quote
    in a later message, or by falling back to the previous ``turn``. Both are null for the first message.

    Quote matching ignores case, whitespace and punctuation. A passage is attributed to the first message in the
    conversation that contains it unquoted; a quote with no earlier source creates no link but is still stripped.
    Null turns sort last, ties are broken by role and text hash, and rows with a null ``conv_id`` form one
    conversation. Duplicate rows are merged into one message and counted in ``copies``.
    """
    indexed = _assign_message_ids(messages)
    conv_sizes = indexed.groupBy("conv_id").agg(F.count("*").alias("messages"))
    with_sizes = join_attributes(
        indexed.select("conv_id", "id"), conv_sizes, {"conv_id": F.col("conv_id")}
    )
    tree = materialize(with_sizes.join(_resolve_parents(indexed), "id").drop("conv_id"))
    positions = materialize(_compute_reply_order(tree))
    parent_positions = positions.select(
        F.col("id").alias("parent"), F.col("position").alias("reply_to")
    )
    linked = indexed.join(positions, "id").join(
        join_lookup(tree, parent_positions, ["parent"], "left"), "id"
    )
    texts = messages.select(
        _message_key(), strip_quotes(text_or_empty()).alias("text")
    ).dropDuplicates(["message"])
    return texts.join(linked, "message").select(
        "conv_id",
        "message.turn",
        "message.role",
        "text",
        "copies",
        "position",
        "depth",
        "reply_to",
        "link",
    )


def render_transcripts(
    linked: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 128
) -> DataFrame:
    """Render linked messages as chat transcripts: ``conv_id, part, n_messages, n_quote_links, turns, transcript``.

    ``template`` is formatted with the role (``unknown`` if null) and the text. Conversations with more than
    ``part_messages`` messages are split into multiple parts. ``turns`` lists the original turn numbers in transcript
    order, with ``?`` for null.
    """
    chat = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("chat")
    parts = linked.groupBy(
        "conv_id", F.floor(F.col("position") / part_messages).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("link") != "turn").alias("n_quote_links"),
        F.array_sort(F.collect_list(F.struct("position", "turn", chat))).alias("all"),
    )
    turns = F.array_join(F.col("all.turn").cast("array<string>"), ",", "?")
    return parts.withColumns(
        {"turns": turns, "transcript": F.array_join("all.chat", "")}
    ).drop("all")
