"""Small input tables that cover the edge cases their schemas allow.

All names, chat texts and corrupted payloads are synthetic. Names and words have low cardinality
to force frequent collisions in spellings, timestamps, and ``seq`` values across the logs.
"""

import json
import random

from tests.support import at

NAMES = [
    *(
        "ann",
        "Ann",
        "ANN",
        " ann",
        "bob",
        "Bob",
        "cy",
        "dee",
        "eve",
        "fay",
        "gus",
        "hal",
        "ivo",
    ),
    *(
        "İda",
        "ıda",
        "ida",
        "οδος",
        "ΟΔΟΣ",
        "straße",
        "STRASSE",
        "ａ",
        "😀",
        'q"\\',
        "",
        None,
    ),
]
WORDS = [
    *(
        "spam",
        "SPAM",
        "Spam",
        "scams",
        "scum",
        "данных",
        "ДАННЫХ",
        "οδος",
        "οδοσ",
        "straße",
        "e",
    ),
    *(
        "E",
        "İdiot",
        "idiot",
        "µ",
        "μ",
        "a.*",
        "50%_",
        "***",
        "𐐀𐐀𐐀𐐀𐐀",
        "spam,",
        "aa",
        "aaaaa",
    ),
]
DICTIONARY_ENTRIES = [
    *WORDS,
    "bad word",
    " Bad  word ",
    "aa aa",
    "aa aa aa",
    "sc ams",
    " spam",
    " ",
    "",
    None,
]
TOKENS = [
    *WORDS,
    *(
        "bad",
        "word",
        "hello",
        "there",
        "ok",
        "ok",
        "",
        "",
        "****",
        "***,",
        "(spam)",
        "spam1spam",
    ),
    *(
        "spammer",
        "scam",
        "scamz",
        "sscams",
        "csams",
        "𐐨𐐨𐐨𐐨",
        "𐐨𐐨𐐨𐐨𐐨",
        "aaaa",
        "aaaaaa",
        "STRASSE",
    ),
    *(
        "a\tspam\nb",
        "\n",
        "spam\N{NO-BREAK SPACE}",
        "spa\N{ZERO WIDTH SPACE}m",
        '"q\\"',
    ),
    *("e\N{COMBINING ACUTE ACCENT}", "\x00\x1f\x7f", "\N{LINE SEPARATOR}"),
]
SAMPLE_TEXTS = ["spam SPAM *** e", "BAD  word aa aa aa aa ", "hello", "Hello", "  "]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{}",
        b'[{"sender":"ann"}]',
        b"\xff\xfe",
    ),
    *(
        b'{"content":',
        b'{"sender":"ann"} x',
        b'{"sender":"ann"}{}',
        b'{"sender":"ann"},null]',
    ),
    *(
        b'{"sender":"ann"}]',
        b'{"sender":"ann"},{}',
        b"{'sender':'ann'}",
        b'{"sender":"ann",}',
    ),
    *(
        b'{"sender":"a\tb"}',
        b'{"sender":"a\\qb"}',
        b'{"sender":"\xc3"}',
        b'{"sender":7}',
    ),
    *(
        b'\xef\xbb\xbf{"sender":"ann"}',
        b'{"sender":"ann","x":NaN}',
        b'{"Sender":"ann"}',
    ),
    *(
        b'{"sender":"ann","content":{"a":1,"a":2}}',
        b'{"sender":"ann","x":{"a":[1],"a":null}}',
    ),
    *(b'{"sender":"ann","blocked":"true"}', b'{"sender":"ann","blocked":0}'),
    *(b'{"x":1,"sender":[]}', b'{"sender":"a","sender":null}'),
    b'{"sender":7,"sender":"ann","content":"a","content":"spam"}',
    *(
        b' \r\n{ "\\u0073ender" : "ann" ,\t"content":"\\ud83d\\ude00 SPAM\\/ " }\n',
        b'{"":1}',
    ),
    *(
        b'{"blockedUsers":"ann"}',
        b'{"blockedUsers":["ann",1]}',
        b'{"blockedUsers":[["ann"]]}',
    ),
    *(
        b'{"blockedUsers":[null]}',
        b'{"blockedUsers":{}}',
        b'{"userName":false}',
        b"\x01",
        b"\x00",
    ),
]
TOPICS = [
    "new_messages",
    "unblocked_messages",
    "processed_messages",
    "user_info",
    "cenz_words",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    messages = _generate_messages(rng)
    accounts = [name for name in NAMES if name is not None]
    return {
        "messages": messages,
        "block_updates": [
            (seq, rng.time(), rng.name(), rng.name(), rng.some(NAMES))
            for seq in rng.seqs(90)
        ],
        "word_updates": [
            (seq, rng.time(), rng.choice(DICTIONARY_ENTRIES), rng.flag())
            for seq in rng.seqs(110)
        ],
        "topic_records": _generate_topic_records(rng),
        "user_quotas": [
            (name, rng.choice([-3, 0, 1, 5, 9, 2**31 - 1]))
            for name in rng.sample(accounts, 20)
        ],
        "word_batches": [
            (
                batch,
                rng.time(),
                rng.some(DICTIONARY_ENTRIES + TOKENS, 12),
                rng.some(DICTIONARY_ENTRIES, 12),
            )
            for batch in rng.seqs(20)
        ],
        "stored_block_lists": [
            (name, rng.name(), rng.some(NAMES, 30))
            for name in [*rng.sample(accounts, 15), "only stored", "also only stored"]
        ],
        "stored_word_flags": [
            (word, rng.random() < 0.5, rng.randrange(900))
            for word in [*rng.sample(DICTIONARY_ENTRIES[:-1], 20), "only stored"]
        ],
        "receipts": _generate_receipts(rng, messages),
        "message_reviews": [
            (seq, rng.flag(), rng.random() < 0.3) for seq in rng.seqs(200)
        ],
        "documents": list(
            enumerate(
                [None, "", "...", ".a..b..", "a. ", "a.\n", *(m[3] for m in messages)]
            )
        ),
    }


class _RandomDataGenerator(random.Random):
    def seqs(self, count):
        return self.sample(range(-100, 900), count)

    def name(self):
        return "ann" if self.random() < 0.25 else self.choice(NAMES)

    def flag(self):
        return self.choice([True, True, False, False, None])

    def time(self):
        """Return a timestamp at or next to a day, week, window or inactivity gap boundary."""
        return at(
            days=self.choice([0, 1, 1, 7, 8, 14, 15]),
            minutes=self.choice([0, 0, 5, 10, 30, 60, 90]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def some(self, items, max_size=4):
        return (
            None
            if self.random() < 0.1
            else self.choices(items, k=self.randint(0, max_size))
        )

    def text(self):
        tokens = self.some(TOKENS, 12)
        if tokens and self.random() < 0.3:
            return self.choice(SAMPLE_TEXTS)
        return None if tokens is None else " ".join(tokens)


def _generate_messages(rng):
    rows = []
    for seq in rng.seqs(700):
        draw, receiver = rng.random(), rng.name()
        key = receiver if rng.random() < 0.75 else rng.name()
        if rows and draw < 0.1:
            rows.append((seq, *rng.choice(rows)[1:]))
        elif draw < 0.2:
            text = rng.choice(["buy now", " BUY  now "])
            rows.append(
                (seq, at(minutes=rng.randrange(12)), key, text, receiver, "Bob", False)
            )
        else:
            rows.append(
                (seq, rng.time(), key, rng.text(), receiver, rng.name(), rng.flag())
            )
    return rows


def _generate_receipts(rng, messages):
    deadline = at(minutes=10) - at()
    tick = at(microseconds=1) - at()
    delays = [-deadline, tick * 1999, deadline, deadline + tick, deadline * 500]
    matched_receipts = [
        (m[0], m[1] + rng.choice(delays), m[2]) for m in rng.choices(messages, k=900)
    ]
    return matched_receipts + [(seq, rng.time(), None) for seq in rng.seqs(60)] * 2


def _generate_topic_records(rng):
    def generate_payload(topic):
        if topic == "cenz_words":
            return rng.choice([b"\x01", b"\x00", b"\x00", b"\x02", b"\x01\x01"])
        if topic == "user_info":
            fields = {"userName": rng.name(), "blockedUsers": rng.some(NAMES)}
        else:
            fields = {
                "content": rng.text(),
                "receiver": rng.name(),
                "sender": rng.name(),
            }
            fields["blocked"] = rng.flag()
        sampled_fields = rng.sample(
            list(fields.items()), len(fields) - (rng.random() < 0.1)
        )
        json_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        return json.dumps(dict(sampled_fields), **json_options).encode()

    def generate_key(topic):
        text = rng.choice(DICTIONARY_ENTRIES) if topic == "cenz_words" else rng.name()
        return (
            None
            if text is None
            else text.encode() + b"\xe2\x82" * (rng.random() < 0.05)
        )

    rows = []
    for topic in [*TOPICS, "some_other_topic"]:
        values = MALFORMED_PAYLOADS + [generate_payload(topic) for _ in range(100)]
        positions = rng.sample(
            [(p, o) for p in range(8) for o in range(50, 140)], len(values)
        )
        rows += [
            (topic, *p, rng.time(), generate_key(topic), v)
            for p, v in zip(positions, values)
        ]
    rows.append(("cenz_words", 99, 0, at(), b"spam", b"\x01"))
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=150)
