"""Reconstruct conversations from messages that quote each other, using only built-in functions.

Mail and forum archives often lack reply headers, but a reply quotes its parent with ``>`` markers,
one per nesting level. Passages are matched on letters and digits only, so a quote still matches
after being rewrapped or trimmed to some of its sentences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.binding import bind, with_columns_no_pushdown
from feedmill.llm.tables import staged, stage_and_count
from feedmill.operators.ordering import numbered
from feedmill.operators.sieve import bloom_filter_rows

# Shorter sentences are too ambiguous to match outside their paragraph.
MIN_SENTENCE_CHARS = 24

_QUOTE_MARKERS = r"[ \t]*+>[> \t]*+"
_BLANK_LINES = r"(?:[ \t]*+\n)*+"

# An attribution line such as "On 3 May, Ann wrote:". Unlike a normal sentence, it has lowercase
# words only after a number or as the author's name.
_ATTRIBUTION_DETAILS = r"(?:\d\S*+ (?:\p{Ll}\S*+ ){0,3}|[^\s\d\p{Ll}]\S*+ ){0,20}"
_WROTE = r"(?:\S++ (?:wrote|writes|a écrit|escribió)|schrieb(?: [^\s:\p{Ll}][^\s:]*+){0,6}) ?:"
_ATTRIBUTION = rf"{_ATTRIBUTION_DETAILS}{_WROTE}[ \t]*+\n{_BLANK_LINES}"
_QUOTE_START = rf"(?:[ \t]*+>|{_ATTRIBUTION}[ \t]*+>)"

# A message alternates between unquoted text (including fenced code) and quotes.
_CODE_FENCE = r"[ \t]*+(?:```|~~~)"
_CODE_BLOCK = rf"{_CODE_FENCE}.*+\n(?:(?!{_CODE_FENCE}).*+\n)*+{_CODE_FENCE}.*+\n?"
_UNQUOTED_TEXT = rf"(?:{_CODE_BLOCK}|(?!{_QUOTE_START})(?:\n|.++\n?))*+"
_QUOTE = rf"(?:{_QUOTE_START}.*+\n?(?:[ \t]*+>.*+\n?)*+{_BLANK_LINES})?+"

# Non-blank lines with the same quote markers; the possessive group avoids a stack overflow.
_PARAGRAPH = rf"(?md)^((?:{_QUOTE_MARKERS})?+)[ \t]*+\S.*+(?:\n\1[ \t]*+[^\s>].*+)*+"


def link_messages(messages_df: DataFrame) -> DataFrame:
    """Link messages (``message_id``, ``sent_at``, ``role``, ``text``) into conversations.

    Returns ``number`` (chronological rank), ``message_id``, ``role``, ``content`` (the text without
    matched quotes), ``parent`` (the number of the message it replies to), ``conversation_id`` and
    ``turn``.

    A quoted passage is matched to the latest earlier message that contains it unquoted. The parent
    is the message with the most matched text at the shallowest quote level that has a match; ties
    go to the later message. The first reply to a message continues its conversation and each later
    reply starts a new one, so every turn replies to the previous turn.

    A quote and its attribution line are removed from ``content`` only if at least part of the quote
    is matched. Other lines starting with ``>`` are kept, and fenced code is never treated as a quote.

    Every row is a separate message, including duplicates and rows with nulls; other columns are
    ignored. Timestamp ties are broken by id, nulls first. Null text is treated as empty. Texts and
    threads may be of any length, and empty input produces empty output.
    """
    parsed_df = staged(_parsed(messages_df), "messages")
    order_cols = ["sent_at", "message_id", "content_hash", "row"]
    ranks_df = numbered(
        parsed_df.select(*order_cols, "n_quotes"), [], order_cols, "number"
    )
    ranks_df = staged(ranks_df.select("row", "number", "n_quotes"), "message-ranks")
    passages_df = parsed_df.join(ranks_df, "row").select("number", F.inline("passages"))
    parents_df = staged(
        ranks_df.join(_find_parents(passages_df), "number", "left"), "parents"
    )
    first_replies_df = (
        parents_df.dropna(subset="parent")
        .groupBy("parent")
        .agg(F.min("number").alias("number"))
    )
    interleaved = F.zip_with(
        "own",
        F.nvl("kept", F.array()),
        lambda text, quote: F.concat_ws("", text, quote),
    )
    content = F.btrim(F.array_join(interleaved, ""), F.lit(" \t\n")).alias("content")
    return (
        parents_df.join(
            _assign_turns(staged(first_replies_df, "first-replies")), "number", "left"
        )
        .withColumn("conversation_id", F.coalesce("head", "number"))
        .fillna({"turn": 0})
        .join(parsed_df, "row")
        .join(_find_unmatched_quotes(parsed_df, parents_df), "row", "left")
        .select(
            "number", "message_id", "role", content, "parent", "conversation_id", "turn"
        )
    )


def build_conversations(messages_df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Group the output of ``link_messages`` into chat transcripts without matched quotes.

    Returns ``conversation_id``, ``part``, ``n_messages`` and ``messages``: each message's id,
    ``role`` and ``content``, in reply order. Conversations are split into parts of at most
    ``max_turns`` turns.
    """
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "role", "content"))
    )
    return (
        link_messages(messages_df)
        .groupBy(
            "conversation_id", F.expr(f"CAST(turn DIV {max_turns} AS int) AS part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.transform(turns, lambda turn: turn.dropFields("turn")).alias("messages"),
        )
    )


def _parsed(messages_df: DataFrame) -> DataFrame:
    """Parse messages into ``own`` (unquoted) blocks, following ``quotes`` and all ``passages``."""
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    df = messages_df.select("message_id", "sent_at", "role", text.alias("text"))
    pattern = F.lit(rf"(?d)(?!\z)({_UNQUOTED_TEXT})({_QUOTE})")
    capture_groups = {"own": 1, "quotes": 2}
    df = with_columns_no_pushdown(
        df,
        {
            name: F.regexp_extract_all("text", pattern, idx)
            for name, idx in capture_groups.items()
        },
    )

    def parse_block(block: Column, quote_idx: Column) -> Column:
        paragraphs = F.regexp_extract_all(block, F.lit(_PARAGRAPH), 0)
        return F.flatten(
            F.transform(
                paragraphs, lambda paragraph: _extract_passages(paragraph, quote_idx)
            )
        )

    def parse_quote(block: Column, quote_idx: Column) -> Column:
        normalised = F.regexp_replace(block, r"(?md)(?:^|\G)[ \t]*+>[ \t]*+", ">")
        return F.filter(
            parse_block(normalised, quote_idx), lambda passage: passage["level"] > 0
        )

    unquoted_passages = F.transform("own", lambda block: parse_block(block, F.lit(-1)))
    return df.select(
        *("message_id", "sent_at", "role", *capture_groups),
        F.size(F.array_remove("quotes", "")).alias("n_quotes"),
        F.flatten(
            F.concat(unquoted_passages, F.transform("quotes", parse_quote))
        ).alias("passages"),
        F.xxhash64("role", "text").alias("content_hash"),
        F.monotonically_increasing_id().alias("row"),
    )


def _extract_passages(paragraph: Column, quote_idx: Column) -> Column:
    """Return a passage struct for the paragraph and for each of its long sentences.

    Each struct has the ``passage`` hash, quote ``level``, ``weight`` and ``quote`` index.
    ``quote_idx`` is the index of the enclosing quote within the message, or -1 for unquoted text.
    """
    marker_count = F.regexp_count(
        F.regexp_extract(paragraph, f"^{_QUOTE_MARKERS}", 0), F.lit(">")
    )
    level = F.when(quote_idx >= 0, marker_count).otherwise(0)
    # The regex also strips markers and newlines. Spaces are common, so a separate pass is faster.
    without_spaces = F.lower(F.replace(paragraph, F.lit(" ")))
    normalised = F.regexp_replace(without_spaces, r"[^a-z\p{L}\p{N}.!?。！？]+", "")

    def build_passages(parsed: Column) -> Column:
        def to_passage(text: Column) -> Column:
            fields = F.struct(
                F.xxhash64(text), parsed["level"], F.length(text), quote_idx
            )
            return fields.cast(
                "struct<passage: bigint, level: int, weight: int, quote: int>"
            )

        sentences = parsed["sentences"]
        long_sentences = F.filter(
            sentences, lambda sentence: F.length(sentence) >= MIN_SENTENCE_CHARS
        )
        distinct_texts = F.array_union(
            F.array(F.concat_ws("", sentences)), long_sentences
        )
        return F.transform(F.array_remove(distinct_texts, ""), to_passage)

    sentences = F.regexp_extract_all(normalised, F.lit("[^.!?。！？]++"), 0)
    return bind(
        F.struct(level.alias("level"), sentences.alias("sentences")), build_passages
    )


def _find_parents(passages_df: DataFrame) -> DataFrame:
    """Find parents by matching quotes to their latest source, range partitioned to avoid skew."""
    # Sort a message's quotes before its unquoted text so that it never becomes its own parent.
    order_cols = ["passage", "number", F.desc("level")]
    partitioned_df = passages_df.repartitionByRange(*order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned_df = staged(partitioned_df, "passages")
    source_number = F.when(F.col("level") == 0, F.col("number"))

    # Only the last passage of a partition can continue into later partitions.
    last_passage = F.max(F.struct("passage", source_number.alias("by")))
    boundaries_df = partitioned_df.groupBy("slice").agg(last_passage.alias("end"))
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = boundaries_df.select(
        "slice", F.max("end").over(preceding_window).alias("carried")
    )
    passage_window = Window.partitionBy("slice", "passage").orderBy(*order_cols[1:])
    parent = F.coalesce(
        F.max(source_number).over(
            passage_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.when(F.col("carried.passage") == F.col("passage"), F.col("carried.by")),
    )
    # Safe to broadcast: carry_df has one row per shuffle partition.
    matches_df = partitioned_df.join(F.broadcast(carry_df), "slice").withColumn(
        "parent", parent
    )
    candidates = matches_df.filter("level > 0 AND parent IS NOT NULL").groupBy(
        "number", "level", "parent"
    )
    candidates = candidates.agg(
        F.sum("weight").alias("weight"), F.collect_set("quote").alias("traced")
    )
    best_candidate = F.max(F.struct(-F.col("level"), "weight", "parent"))
    matched_quotes = F.array_distinct(F.flatten(F.collect_list("traced"))).alias(
        "traced"
    )
    return candidates.groupBy("number").agg(
        best_candidate["parent"].alias("parent"), matched_quotes
    )


def _find_unmatched_quotes(parsed_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Return unmatched quotes as ``kept``, with nulls in place of the matched ones.

    A Bloom filter limits the shuffle to messages that may have unmatched quotes.
    """
    unmatched_df = parents_df.filter(
        "n_quotes > coalesce(array_size(traced), 0)"
    ).select("row", "traced")
    quotes_df = bloom_filter_rows(
        parsed_df.select("row", "quotes"), unmatched_df, ["row"]
    ).join(unmatched_df, "row")
    unmatched_expr = "transform(quotes, (quote, place) -> if(array_contains(traced, place), NULL, quote))"
    return quotes_df.selectExpr("row", f"{unmatched_expr} AS kept")


def _assign_turns(links_df: DataFrame) -> DataFrame:
    """Compute each linked message's chain ``head`` and ``turn`` by pointer doubling.

    ``onward`` is null once the head is reached. Chains do not branch, so there are no hot join keys.
    """
    pointers_df = links_df.selectExpr("number AS parent", "number AS onward")
    state_df = links_df.join(pointers_df, "parent", "left")
    state_df = state_df.selectExpr("number", "parent AS head", "1L AS turn", "onward")
    while True:
        state_df, unresolved_count = stage_and_count(
            state_df, "turns", where="onward IS NOT NULL"
        )
        if not unresolved_count:
            return state_df.drop("onward")
        ancestors_df = state_df.toDF("onward", "far_head", "far_turn", "far_onward")
        updated_df = state_df.join(ancestors_df, "onward")
        updated_df = updated_df.selectExpr(
            "number", "far_head", "turn + far_turn", "far_onward"
        )
        state_df = state_df.filter("onward IS NULL").union(updated_df)
