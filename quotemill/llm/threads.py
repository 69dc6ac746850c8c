"""Reconstruct chat conversations from email or forum messages by matching quoted text.

Each quoted passage is joined by hash to the latest earlier message that contains it unquoted. A message's parent is the
best match for its outermost quote. The first reply continues a conversation, and each later reply to the same message
starts a new one that references its parent, so every message is exactly one turn of one conversation.

Messages are (message_id, sent_at, role, text), ordered by sent_at and then message_id, with nulls first. Null text is
treated as empty. Rows are deduplicated on all four columns, not on the id alone. Other columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm import quote_levels
from quotemill.llm.frames import let, checkpoint_to_scratch
from quotemill.llm.quote_levels import SENTENCE
from quotemill.operators.ranking import with_running_max

# One ChatML turn. Literal markers in a message are escaped with a space so they can't start or end a turn.
_TURN_BODY = (
    r"replace(concat(replace(one.role, '\n', ' '), '\n', one.text), '<|im_', '<| im_')"
)
_CHAT_TURN = rf"concat('<|im_start|>', {_TURN_BODY}, '<|im_end|>\n')"


def link_replies(messages: DataFrame, min_sentence_chars: int = 20) -> DataFrame:
    """Return one row per message with message_id, sent_at, role, `text` stripped of quotes, and its thread position.

    parent_id, thread_id and depth locate the message in the reply tree. conversation_id and turn locate it in its chain
    of first replies. Threads and conversations take the id of their first message, and `conversation_key` disambiguates
    duplicate or null ids. Partial quotes are matched on sentences of at least `min_sentence_chars` characters. A
    message with no matched quote starts a new thread.
    """
    projected = messages.select("message_id", "sent_at", "role", "text")
    message_key = struct(
        "sent_at",
        "message_id",
        xxhash64("role", isnull("role"), "text").alias("content"),
    )

    def extract_parts(lines):
        return struct(
            quote_levels.unquoted_text(lines).alias("text"),
            quote_levels.extract_passages(lines).alias("passages"),
        )

    parts = let(quote_levels.parse_quote_levels(col("text")), extract_parts)
    parsed = projected.select(
        message_key.alias("message"), "role", parts.alias("parts")
    )
    full_passages = F.filter(
        "parts.passages", lambda passage: passage.kind != SENTENCE
    ).alias("wholes")
    sentences = F.filter(
        "parts.passages",
        lambda passage: (passage.kind == SENTENCE)
        & (passage["size"] >= min_sentence_chars),
    )
    parsed = checkpoint_to_scratch(
        parsed.select(
            "message", "role", "parts.text", full_passages, sentences.alias("sentences")
        )
    )
    deduplicated = parsed.select("message", "role", "text").dropDuplicates(["message"])
    return deduplicated.join(
        _compute_thread_positions(_find_reply_edges(parsed)), "message", "left"
    ).selectExpr(
        "message.message_id",
        "message.sent_at",
        "role",
        "text",
        "parent.message_id AS parent_id",
        "coalesce(top, message).message_id AS thread_id",
        "coalesce(depth, 0) AS depth",
        "coalesce(head, top, message).message_id AS conversation_id",
        "coalesce(turn, 0) AS turn",
        "xxhash64(coalesce(head, top, message)) AS conversation_key",
    )


def format_chats(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Format the output of `link_replies` as (conversation_id, part, replies_to, messages, text), in reply order.

    Long conversations are split into parts. `replies_to` is the parent of the part's first turn, `messages` holds its
    unescaped (role, content) pairs, and `text` renders them as ChatML with any markers inside a turn escaped. A null
    role defaults to "user", and quote-only turns are dropped. Conversations that share an id are kept separate, so no
    row holds more than `turns_per_part` turns.
    """
    turn = struct(
        "turn",
        "sent_at",
        coalesce("role", lit("user")).alias("role"),
        "text",
        "parent_id",
    )
    part = expr(f"turn DIV {turns_per_part:d} AS part")
    grouped = turns.filter("text != ''").groupBy(
        "conversation_id", "conversation_key", part
    )
    return grouped.agg(sort_array(collect_list(turn)).alias("turns")).selectExpr(
        "conversation_id",
        "part",
        "turns[0].parent_id AS replies_to",
        "transform(turns, one -> struct(one.role AS role, one.text AS content)) AS messages",
        f"array_join(transform(turns, one -> {_CHAT_TURN}), '') AS text",
    )


def _find_reply_edges(parsed: DataFrame) -> DataFrame:
    """Return (message, parent) for each message with at least one matched quote.

    A full match on the outermost quote always ranks highest, so those are resolved first. Sentences and nested quotes,
    which make up most passages, are shuffled only for the messages that remain unresolved.
    """
    parsed = parsed.withColumn(
        "outermost", array_min(F.filter("wholes.level", lambda level: level > 0))
    )
    full_passages = parsed.select("message", "outermost", inline("wholes")).filter(
        "level IN (0, outermost)"
    )
    resolved = checkpoint_to_scratch(
        _select_parents(_match_original_messages(full_passages.drop("outermost")))
    )
    unresolved = checkpoint_to_scratch(
        parsed.filter("outermost IS NOT NULL")
        .select("message")
        .join(resolved, "message", "left_anti")
    )
    if unresolved.isEmpty():
        return resolved
    passage_cols = "message", inline(concat("wholes", "sentences"))
    quoted = checkpoint_to_scratch(
        parsed.join(unresolved, "message", "left_semi")
        .select(*passage_cols)
        .filter("level > 0")
    )
    quoted_hashes = checkpoint_to_scratch(quoted.select("hash").distinct())
    originals = checkpoint_to_scratch(
        parsed.select(*passage_cols)
        .filter("level = 0")
        .join(quoted_hashes, "hash", "left_semi")
    )
    return resolved.unionByName(
        checkpoint_to_scratch(
            _select_parents(_match_original_messages(quoted.unionByName(originals)))
        )
    )


def _match_original_messages(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to its `original`, the latest earlier message that contains it unquoted."""
    with_original = with_running_max(
        passages,
        ["hash"],
        ["message", "-level"],
        "original",
        "IF(level = 0, message, NULL)",
    )
    return with_original.filter("level > 0 AND original IS NOT NULL")


def _select_parents(matches: DataFrame) -> DataFrame:
    """Select each message's parent by outermost level, then strongest passage kind, most matched text and recency."""
    aggregations = F.max("kind").alias("kind"), F.sum("size").alias("size")
    candidates = matches.groupBy("message", "original", "level").agg(*aggregations)
    return candidates.groupBy("message").agg(
        expr("max_by(original, struct(-level, kind, size, original)) AS parent")
    )


def _compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute each reply's thread root (`top`), `depth`, conversation start (`head`, null for the root) and `turn`.

    Uses pointer jumping: each iteration doubles the resolved path length and checkpoints only the replies that were
    still active. Parents always precede their replies, so there are no cycles.
    """
    first_replies = replies.groupBy("parent").agg(F.min("message").alias("message"))
    first_replies = checkpoint_to_scratch(
        first_replies.selectExpr("message", "true AS is_first")
    )
    paths = checkpoint_to_scratch(
        replies.join(first_replies, "message", "left").selectExpr(
            "message",
            "parent",
            "parent AS top",
            "1L AS depth",
            "if(is_first, NULL, message) AS head",
            "if(is_first, 1L, 0L) AS turn",
            "true AS climbs",
        )
    )
    converged = paths.limit(0)
    while not paths.filter("climbs").isEmpty():
        all_paths = converged.unionByName(paths)
        ancestors = all_paths.selectExpr(
            "message AS top", "struct(top, depth, head, turn, climbs) AS above"
        )
        extended = (
            paths.filter("climbs")
            .join(ancestors, "top", "left")
            .selectExpr(
                "message",
                "parent",
                "coalesce(above.top, top) AS top",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(head, above.head) AS head",
                "turn + if(head IS NULL, coalesce(above.turn, 0), 0) AS turn",
                "coalesce(above.climbs, false) AS climbs",
            )
        )
        converged = all_paths.filter("NOT climbs")
        paths = checkpoint_to_scratch(extended)
    return converged.unionByName(paths)
