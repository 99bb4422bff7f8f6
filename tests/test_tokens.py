"""Token reports over made-up posts, with expected rows written by hand."""

from __future__ import annotations

from chanlake.operators import tokens

POSTS = [
    ("shop", 1, "b", 0, "Cream soap cream"),
    ("shop", 2, "a", 1, "soap, lotion tea"),
    ("care", 1, "a", 0, "Zinc lotion"),
    ("care", 2, "c", 0, None),
    (None, 3, "c", 1, "zinc mask mask"),
]


def posts(spark):
    return spark.createDataFrame(POSTS, "channel_name string, message_id long, lake_file string, file_pos int, message_text string")


def groups_messages(df) -> bool:
    """Whether a task holds a row for each message and token."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("Aggregate [" in line and "message_id" in line for line in plan.splitlines())


def test_token_counts(spark):
    got = tokens.token_counts(posts(spark))
    assert {tuple(r) for r in got.collect()} == {("cream", 2, 1), ("soap", 2, 2), ("lotion", 2, 2), ("zinc", 2, 2), ("mask", 2, 1)}
    assert not groups_messages(got)


def test_top_tokens_per_channel(spark):
    got = tokens.top_tokens_per_channel(posts(spark), k=2)
    assert {tuple(r) for r in got.collect()} == {
        ("shop", 1, "soap", 2), ("shop", 2, "cream", 2),
        ("care", 1, "zinc", 1), ("care", 2, "lotion", 1),
        (None, 1, "mask", 2), (None, 2, "zinc", 1),
    }
    assert not groups_messages(got)


def test_top_tokens_of_all_posts(spark):
    got = tokens.top_tokens_full_corpus(posts(spark), k=3)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, "zinc", 2), (2, "lotion", 2), (3, "soap", 2)]
    assert not groups_messages(got)
