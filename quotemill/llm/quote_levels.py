"""Column functions that split a message into unquoted text and nested quote levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from quotemill.llm.frames import let

# Passage kinds, from weakest to strongest match: one sentence, a whole level, a level plus the level it quotes.
SENTENCE, WHOLE, IN_CONTEXT = 1, 2, 3

_QUOTE_PREFIX = r"^[ \t]*>[> \t]*"

# Match whitespace other than a single space, and the space after a sentence. Both patterns run the lookbehind only
# after matching whitespace, so every other character costs one comparison.
_ODD_SPACE = r"\s(?:\s+|(?<! ))"
_SENTENCE_GAP = r" (?<=[.!?] )"

# Match the end of a quote attribution line in English, French, German or Spanish.
_ATTRIBUTION = r"(?i)(wrote|writes|a écrit|schrieb[^:]{0,200}|escribió) ?:\s*$"


def parse_quote_levels(text: Column) -> Column:
    """Parse text into an array with one (level, words) struct per line. The level is the number of leading `>` markers.

    Attribution lines such as "... wrote:" that introduce a deeper level are dropped. Null text yields one empty line.
    """

    def parse_line(line: Column) -> Column:
        level = length(translate(regexp_extract(line, _QUOTE_PREFIX, 0), " \t", ""))
        return struct(
            level.alias("level"), regexp_replace(line, _QUOTE_PREFIX, "").alias("words")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, i: Column) -> Column:
            next_line = get(lines, i + 1)
            line_after_next = get(lines, i + 2)
            next_level = greatest(
                next_line.level,
                when(trim(next_line.words) == "", line_after_next.level),
            )
            return ~(
                (coalesce(next_level, lit(0)) > line.level)
                & line.words.rlike(_ATTRIBUTION)
            )

        return F.filter(lines, should_keep)

    text = coalesce(text, lit(""))
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return let(transform(split(text, "\n"), parse_line), drop_attributions)


def unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines and trim leading and trailing whitespace."""
    return btrim(_level_text(lines, lit(0)), lit(" \t\n"))


def extract_passages(lines: Column) -> Column:
    """Return an array of distinct (level, kind, size, hash) structs for the passages at each quote level.

    Case and whitespace are normalized first, so a rewrapped quote has the same hash as the original.
    """

    def normalize_level_text(level: Column) -> Column:
        return trim(regexp_replace(lower(_level_text(lines, level)), _ODD_SPACE, " "))

    def extract_level_passages(
        level: Column, level_text: Column, context: Column
    ) -> Column:
        def build_passage(
            kind: int, text: Column, *extra_hash_columns: Column
        ) -> Column:
            fields = {"level": level, "kind": lit(kind), "size": length(text)}
            fields["hash"] = xxhash64(lit(kind), text, *extra_hash_columns)
            return struct(*(value.alias(name) for name, value in fields.items()))

        sentences = array_distinct(split(level_text, _SENTENCE_GAP))
        whole_passages = array(
            build_passage(WHOLE, level_text),
            build_passage(IN_CONTEXT, level_text, context),
        )
        passages = concat(
            whole_passages,
            transform(sentences, lambda sentence: build_passage(SENTENCE, sentence)),
        )
        return F.filter(
            passages,
            lambda p: (p["size"] > 0) & ((p.kind != IN_CONTEXT) | (context != "")),
        )

    def extract_all_levels(levels: Column) -> Column:
        return let(
            transform(levels, normalize_level_text),
            lambda texts: transform(
                levels,
                lambda level, i: extract_level_passages(
                    level, texts[i], get(texts, i + 1)
                ),
            ),
        )

    return flatten(let(sort_array(array_distinct(lines.level)), extract_all_levels))


def _level_text(lines: Column, level: Column) -> Column:
    return array_join(F.filter(lines, lambda line: line.level == level).words, "\n")
