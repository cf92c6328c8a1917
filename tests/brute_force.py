"""Row-by-row Python reference implementation of moderation, for results SQL cannot express."""

import json
from collections import defaultdict

from tests.support import load

MESSAGE_FIELDS = {"content": str, "receiver": str, "sender": str, "blocked": bool}
LIST_FIELDS = {"userName": str, "blockedUsers": list}


def fold(text):
    if text is None:
        return None
    return "".join((c.upper() if len(c.upper()) == 1 else c).lower()[0] for c in text)


def folded_tokens(text):
    return [token for token in fold(text or "").split(" ") if token]


def mask(text, is_banned):
    return " ".join(
        "***" if t and is_banned(fold(t)) else t for t in text.rstrip(" ").split(" ")
    )


def banned_words(data_dir):
    return {
        fold(row.word)
        for row in load(data_dir, "word_updates")
        if row.banned and row.word
    }


def listed_pairs(update):
    names = (name for name in update.blocked_users or [] if name is not None)
    return (
        set()
        if update.record_key is None
        else {(update.record_key, fold(n)) for n in names}
    )


def load_block_pairs(data_dir):
    return set().union(*map(listed_pairs, load(data_dir, "block_updates")))


def decode_value(topic, value):
    """Return the decoded fields and the rejection reason, if any."""
    if value is None:
        return {}, None
    if topic == "cenz_words":
        return {"banned": value == b"\x01"}, (
            None if value in (b"\x00", b"\x01") else "bad_flag"
        )
    try:
        fields = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        return {}, "malformed"
    schema = LIST_FIELDS if topic == "user_info" else MESSAGE_FIELDS
    if not isinstance(fields, dict) or not all(
        _matches_type(fields.get(f), t) for f, t in schema.items()
    ):
        return {}, "malformed"
    if fields.keys() - schema.keys():
        return fields, "unknown_field"
    return fields, (
        "null_sender" if "sender" in schema and fields.get("sender") is None else None
    )


class Record:
    def __init__(self, row):
        self.topic = row.topic
        self.ts = row.ts
        self.value = row.value_bytes
        self.key_bytes = row.key_bytes
        self.position = (row.partition_id, row.record_offset)
        self.key = (
            None if row.key_bytes is None else row.key_bytes.decode(errors="replace")
        )
        self.fields, self.reason = decode_value(row.topic, row.value_bytes)

    def get(self, *names):
        fields = self.fields | {"blocked": bool(self.fields.get("blocked"))}
        return tuple(map(fields.get, names))


def records(data_dir):
    return [Record(row) for row in set(load(data_dir, "topic_records"))]


def accepted(data_dir, topic):
    requires_key = topic in ("user_info", "cenz_words")
    valid = (
        r
        for r in records(data_dir)
        if r.topic == topic and r.value is not None and not r.reason
    )
    return [r for r in valid if r.key is not None or not requires_key]


def refused(data_dir):
    invalid = (r for r in records(data_dir) if r.reason)
    return [
        r
        for r in invalid
        if r.key is not None or r.topic not in ("user_info", "cenz_words")
    ]


def load_topic_blocks(data_dir):
    timestamps = defaultdict(list)
    for record in accepted(data_dir, "user_info"):
        for name in record.fields.get("blockedUsers") or []:
            timestamps[record.key, fold(name)].append(record.ts)
    return timestamps


def load_topic_bans(data_dir):
    timestamps = defaultdict(list)
    for record in accepted(data_dir, "cenz_words"):
        if record.fields["banned"]:
            timestamps[fold(record.key)].append(record.ts)
    return timestamps


def mask_record(record, bans, applies):
    return mask(
        record.fields["content"],
        lambda t: any(applies(ts, record.ts) for ts in bans[t]),
    )


def moderate_topics(data_dir, applies):
    """Yield moderated messages, using updates for which ``applies(update_ts, message_ts)`` is true."""
    bans = load_topic_bans(data_dir)
    blocks = load_topic_blocks(data_dir)
    for record in accepted(data_dir, "new_messages"):
        content, receiver, sender = record.get("content", "receiver", "sender")
        if any(applies(ts, record.ts) for ts in blocks[record.key, fold(sender)]):
            yield (
                *record.position,
                "blocked_messages",
                record.key,
                content,
                receiver,
                sender,
            )
        elif content is not None:
            masked = mask_record(record, bans, applies)
            yield (
                *record.position,
                "processed_messages",
                record.key,
                masked,
                receiver,
                sender,
            )


def moderate_with_feedback(data_dir):
    logs = ("messages", "block_updates", "word_updates")
    events = [
        (row.seq, order, row)
        for order, log in enumerate(logs)
        for row in load(data_dir, log)
    ]
    blocked, banned = set(), set()
    for seq, order, row in sorted(events):
        if logs[order] == "block_updates":
            blocked |= listed_pairs(row)
        elif logs[order] == "word_updates":
            banned |= {fold(row.word)} if row.banned else set()
        elif (row.record_key, fold(row.sender)) in blocked:
            yield seq, "blocked", False
        elif row.sender is None or row.content is None:
            yield seq, "rejected", False
        else:
            mask_count = mask(row.content, banned.__contains__).split(" ").count("***")
            triggers_block = mask_count > 2 and row.receiver is not None
            blocked |= {(row.receiver, fold(row.sender))} if triggers_block else set()
            yield seq, "delivered", triggers_block


def area_under_roc(scores_and_labels):
    """Compute ROC AUC (the probability a positive outranks a negative) from (score, label) pairs."""
    label_counts = defaultdict(lambda: [0, 0])
    for score, label in scores_and_labels:
        label_counts[score][label] += 1
    u_statistic = negatives = positives = 0
    for _, (tied_negatives, tied_positives) in sorted(label_counts.items()):
        u_statistic += tied_positives * (negatives + tied_negatives / 2)
        negatives = negatives + tied_negatives
        positives = positives + tied_positives
    return u_statistic / (negatives * positives)


def _matches_type(value, expected_type):
    if isinstance(value, list) and not all(_matches_type(item, str) for item in value):
        return False
    return value is None or isinstance(value, expected_type)
