"""Test quotation linking on synthetic messages."""

from __future__ import annotations

import random
import textwrap

from pyspark.sql import functions as F

from tests.llm.corpora import prose
from tests.support import make_dataframe, collect_tuples
from tillbook.llm.quotations import link_quotations

MESSAGE_SCHEMA = {"message_id": "bigint", "sent": "bigint", "text": "string"}
MESSAGE_SCHEMA |= {"forum": "string", "author": "string"}


def collect_quotation_links(spark, rows, *columns):
    extra_columns = dict.fromkeys(
        ("lines", "depth", "parent_id", "position"), F.lit("extra")
    )
    links_df = link_quotations(
        make_dataframe(spark, MESSAGE_SCHEMA, rows).withColumns(extra_columns)
    )
    return sorted(collect_tuples(links_df, "message_id", *columns))


def test_reconstructs_reply_tree_from_rewrapped_quotes(spark):
    rng = random.Random(1)
    bodies, parents, depths, rows = [], [], [], []
    for i in range(200):
        # Build a long chain, then attach about a third of the remaining replies to its root and
        # the rest to random earlier messages.
        parent = i - 1 if i < 40 else rng.choice([0, *rng.sample(range(i), 2)])
        bodies.append(f"{prose(rng, 12)}. {prose(rng, 30_000 if i == 7 else 9)}!")
        quote = textwrap.fill(
            bodies[parent].replace("w", "W"), 30, break_long_words=False
        )
        if i and parents[parent] is not None:
            quote = f"> {bodies[parents[parent]]}\n{quote}"
        quote_block = (
            f"On Monday, someone wrote:\n{textwrap.indent(quote, '> ')}\n\n"
            if i
            else ""
        )
        rows.append((i, i, quote_block + bodies[i]))
        parents.append(parent if i else None)
        depths.append(depths[parent] + 1 if i else 0)
    order = sorted(range(200), key=depths.__getitem__)
    actual = collect_quotation_links(
        spark, rows, "conversation_id", "parent_id", "depth", "position", "text"
    )
    assert actual == [
        (n, 0, parents[n], depths[n], order.index(n), bodies[n]) for n in range(200)
    ]


def test_resolves_parents_for_edge_cases(spark):
    rows = [
        (1, None, "Short one. A longer sentence here."),
        (1, None, "Short one. A longer sentence here."),
        (1, 9, "Same id, sent later."),
        (2, 1, "Short one. Something else entirely, and longer still."),
        (3, 2, "> short one\nThe first to write it is the original."),
        (
            4,
            2,
            "> Short one.\n> Something else entirely and longer still\r\nMost quoted wins.",
        ),
        (5, 3, ">> A longer sentence here.\n> Lost parent.\nSo the grandparent it is."),
        (6, 0, "> Most quoted wins.\nBut that was written later."),
        (7, 4, "> Short one.\nIn another forum.", "other"),
        (8, 4, None),
        (9, 4, "As she wrote:\nno quote follows.\n> no quote follows."),
        (None, 0, "No id."),
    ]
    assert collect_quotation_links(spark, rows, "parent_id", "quote_level", "text") == [
        (1, None, None, "Short one. A longer sentence here."),
        (2, None, None, "Short one. Something else entirely, and longer still."),
        (3, 1, 1, "The first to write it is the original."),
        (4, 2, 1, "Most quoted wins."),
        (5, 1, 2, "So the grandparent it is."),
        (6, None, None, "But that was written later."),
        (7, None, None, "In another forum."),
        (8, None, None, ""),
        (9, None, None, "As she wrote:\nno quote follows."),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_quotation_links(spark, []) == []
