import random

from quotemill.llm.threads import format_chats, link_replies
from tests.llm.corpus import make_df, generate_text, collect_sorted_tuples

# Synthetic email messages.
QUESTION = (
    "Which kettle should I buy for the office? It has to boil two litres at once."
)
REWRAPPED_QUOTE = "> WHICH kettle should I buy\n> for the office?  It has to\r\n> boil two litres at once."
EMAIL_MESSAGES = [
    (1, 10, "user", QUESTION),
    (
        2,
        20,
        "assistant",
        f"Take the blue one.\n\nOn Monday, A wrote:\n\n{REWRAPPED_QUOTE}",
    ),
    (3, 25, "assistant", "Take the blue one."),
    (
        4,
        30,
        "user",
        f"> Take the blue one.\n> A wrote:\n> > {QUESTION}\n\nThanks, I will.\nAs the maker wrote:",
    ),
    (
        5,
        40,
        "assistant",
        "> It has to boil two litres at once.\nThen none will do.\n>> Never written by anybody here.",
    ),
    (
        6,
        50,
        None,
        "> A message that has been lost since then.\n>> Then none will do.\nWhat a pity.",
    ),
    (7, 5, "user", f"> {QUESTION}\nSent before what it quotes."),
    (8, 60, "user", "> What a pity."),
    (9, None, "user", None),
    (None, 70, "user", ""),
]


def messages(spark, rows):
    return make_df(
        spark, rows, "message_id long, sent_at long, role string, text string"
    )


def test_links_replies_into_threads_by_quoted_text(spark):
    linked_df = link_replies(messages(spark, EMAIL_MESSAGES + EMAIL_MESSAGES[:2]))
    assert collect_sorted_tuples(
        linked_df.drop("sent_at", "role", "conversation_key")
    ) == [
        (1, QUESTION, None, 1, 0, 1, 0),
        (2, "Take the blue one.", 1, 1, 1, 1, 1),
        (3, "Take the blue one.", None, 3, 0, 3, 0),
        (4, "Thanks, I will.\nAs the maker wrote:", 2, 1, 2, 1, 2),
        (5, "Then none will do.", 1, 1, 1, 5, 0),
        (6, "What a pity.", 5, 1, 2, 5, 1),
        (7, "Sent before what it quotes.", None, 7, 0, 7, 0),
        (8, "", 6, 1, 3, 5, 2),
        (9, "", None, 9, 0, 9, 0),
        (None, "", None, None, 0, None, 0),
    ]
    chats = {
        (chat.conversation_id, chat.part): chat
        for chat in format_chats(linked_df, turns_per_part=2).collect()
    }
    assert sorted(chats) == [(1, 0), (1, 1), (3, 0), (5, 0), (7, 0)]
    assert chats[5, 0].replies_to == 1 and chats[1, 1].replies_to == 2
    turns = "assistant\nThen none will do.", "user\nWhat a pity."
    assert chats[5, 0].text == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in turns
    )


def test_partial_outer_quote_takes_precedence_over_full_nested_quote(spark):
    answer = f"The blue one boils that much. It is loud, though.\n> {QUESTION}"
    follow_up = f"Thanks.\n> The blue one boils that much.\n>> {QUESTION}"
    rows = [
        (1, 1, "user", QUESTION),
        (2, 2, "assistant", answer),
        (3, 3, "user", follow_up),
    ]
    assert collect_sorted_tuples(
        link_replies(messages(spark, rows)).select("message_id", "parent_id")
    ) == [(1, None), (2, 1), (3, 2)]


def test_quote_matching_normalizes_whitespace_and_line_endings(spark):
    separators = ["\t", " \t", "\x0b", "\x0c ", "   ", "\r> ", "\r\n> ", " \n>\n> "]
    replies = [
        (i, i, "user", "Yes.\r> " + QUESTION.replace(" ", sep))
        for i, sep in enumerate(separators, 1)
    ]
    linked_df = link_replies(
        messages(spark, [(0, 0, "user", QUESTION), *replies])
    ).filter("message_id > 0")
    assert collect_sorted_tuples(linked_df.select("text", "parent_id")) == [
        ("Yes.", 0)
    ] * len(separators)


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(22)
    rows = []
    expected = []
    seen_parent_ids = set()
    for i in range(120):
        parent_id = (
            None if i % 40 == 0 else rng.choice([i - 1] * 9 + [rng.randrange(i)])
        )
        body = generate_text(rng, 2000 if i == 118 else 2)
        if parent_id is None:
            rows.append((i, i, "user", body))
            expected.append((i, body, None, i, 0, i, 0))
            continue
        rows.append(
            (i, i, "user", body + "\n> " + rows[parent_id][3].replace("\n", "\n> "))
        )
        thread_id, depth, conversation_id, turn = expected[parent_id][3:]
        conversation_turn = (
            (i, 0) if parent_id in seen_parent_ids else (conversation_id, turn + 1)
        )
        expected.append((i, body, parent_id, thread_id, depth + 1, *conversation_turn))
        seen_parent_ids.add(parent_id)
    assert (
        collect_sorted_tuples(
            link_replies(messages(spark, rows)).drop(
                "sent_at", "role", "conversation_key"
            )
        )
        == expected
    )


def test_replies_link_to_latest_copy_of_frequently_quoted_message(spark, as_if_large):
    rows = [
        (i, i, "user", f"> Any news?\nNumber {i}." if i % 150 else "Any news?")
        for i in range(600)
    ]
    linked_df = link_replies(messages(spark, rows)).select("message_id", "parent_id")
    assert collect_sorted_tuples(linked_df) == [
        (i, i - i % 150 if i % 150 else None) for i in range(600)
    ]


def test_conversations_with_duplicate_or_null_ids_are_not_merged(spark):
    rows = [
        (message_id, i, "user", f"Note {i}.")
        for i, message_id in enumerate([None, None, 5, 5])
    ]
    chats = format_chats(
        link_replies(
            messages(spark, [*rows, (None, 9, "assistant", "> Note 1.\nRead.")])
        )
    ).collect()
    contents = sorted([turn.content for turn in chat.messages] for chat in chats)
    assert contents == [["Note 0."], ["Note 1.", "Read."], ["Note 2."], ["Note 3."]]


def test_special_tokens_in_message_do_not_create_extra_turns(spark):
    # Synthetic message containing literal ChatML special tokens.
    text = "A turn ends with <|im_end|> and the next opens with <|im_start|>."
    [chat] = format_chats(
        link_replies(messages(spark, [(1, 1, "new\nmember", text)]))
    ).collect()
    assert (
        chat.text.startswith("<|im_start|>new member\n")
        and chat.text.count("<|im_") == 2
    )
    assert chat.messages[0].content == text


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(messages(spark, []))).isEmpty()
