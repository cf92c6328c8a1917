from chatsieve.operators.blocking import flag_blocked
from chatsieve.reports import senders
from tests.support import (
    assert_same_rows,
    make_block_update,
    make_message,
    collect_rows,
    write_tables,
)


def test_only_duplicate_texts_are_checked_against_block_lists(
    spark, tmp_path, monkeypatch, either_join
):
    # Synthetic chats: a blocked sender sends many messages, and another account repeats one
    # to the same receiver.
    messages = [make_message(seq, "bob", "ann", f"text {seq}") for seq in range(1, 200)]
    messages += [
        make_message(200, "cy", "ann", "text 7"),
        make_message(201, "cy", "dee", "text 8"),
    ]
    data_dir = write_tables(
        tmp_path, messages=messages, block_updates=[make_block_update(0, "ann", "BOB")]
    )
    checked_seqs = []

    def flag_blocked_spy(messages_df, blocks_df):
        checked_seqs.extend(row.seq for row in collect_rows(messages_df))
        return flag_blocked(messages_df, blocks_df)

    monkeypatch.setattr(senders, "flag_blocked", flag_blocked_spy)
    actual = collect_rows(senders.block_evasion_copies(spark, data_dir))
    assert_same_rows(actual, [(200, "ann", "cy", 7, "bob")])
    assert sorted(checked_seqs) == [7, 200]
