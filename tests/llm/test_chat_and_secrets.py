import base64
import gzip
import zlib
from functools import reduce
from urllib.parse import quote

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sylvan.llm.chat import escape, fold_events, format_chats, parse, render, unescape
from sylvan.llm.secrets import find_secrets, secret_spans


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]), st.text("<|\\im_endstar>\n é"))))
def test_rendered_turns_read_back(turns):
    formatted, loss = render(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]
    assert all("<|" not in escape(t) for _, t in turns)


def test_events_fold_to_final_messages(spark):
    # Made up for the test: no real chat.
    events = [(1, 1, "a", "user", "delta", "Hel"), (1, 2, "a", None, "delta", "lo"), (1, 3, "b", "assistant", "delta", "No"),
              (1, 4, "b", None, "regenerate", None), (1, 5, "b", None, "delta", "Y"), (1, 7, "b", None, "delta", "s"), (1, 6, "b", None, "delta", "e"),
              (1, 8, "a", None, "edit", "Hi"), (1, 9, "a", None, "delta", "!"), (2, 1, "a", None, None, "lost"), (None, None, None, "user", "delta", None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, role string, kind string, text string")
    got = {(r.conv_id, r.place): (r.role, r.text) for r in fold_events(log).collect()}
    assert got == {(1, 1): ("user", "Hi!"), (1, 3): ("assistant", "Yes"), (2, 1): ("", ""), (None, None): ("user", "")}
    chats = {r.conv_id: r.formatted for r in format_chats(log).collect()}
    assert chats[1] == "<|im_start|>user\nHi!<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    assert format_chats(log.limit(0)).count() == 0


# Made up for the test: none of these opens anything.
SECRET = "password = made-up-value-1"


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(reduce(lambda data, _: gzip.compress(data), range(12), s.encode())).decode(),
    lambda s: quote(base64.urlsafe_b64encode(zlib.compress(base64.b64encode(s.encode() * 2))).decode() + "%41"),
])
def test_secrets_below_layers_are_placed_in_the_text(wrap):
    hidden = wrap(SECRET)
    base, spans = find_secrets(f"été {hidden} end")
    assert not base and spans
    assert all(4 <= a < b <= 4 + len(hidden) for a, _, b in spans)


def test_every_copy_of_an_encoded_secret_is_found():
    hidden = base64.b64encode(quote(base64.b64encode(SECRET.encode()).decode() + "%").encode()).decode()
    text = f"{hidden} and {hidden}, {hidden}"
    places = [i for i in range(len(text)) if text.startswith(hidden, i)]
    assert find_secrets(text)[1] == [(i, 0, i + len(hidden)) for i in places]


@pytest.mark.parametrize("pack", [bytes, zlib.compress, gzip.compress])
@pytest.mark.parametrize("before, after", [("https://example.com/", "/edit"), ("my-long_file-name/", " "), ("internationalization\n", "\nThen")])
def test_base64_is_found_inside_a_longer_run(pack, before, after):
    hidden = base64.urlsafe_b64encode(pack(SECRET.encode())).decode().rstrip("=")
    spans = find_secrets(before + hidden + after)[1]
    assert any(kind == 0 and a == len(before) and b >= len(before + hidden) for a, kind, b in spans)


@pytest.mark.parametrize("line_end", ["\n", "\r\n  "])
def test_wrapped_base64_is_read_as_a_whole(line_end):
    plain = "".join(f"{i} é " for i in range(9)) + SECRET + " and so on" * 20
    for data in (plain.encode(), zlib.compress(bytes(range(33, 127)) * 2 + plain.encode())):
        encoded = base64.b64encode(data).decode()
        lines = [encoded[i:i + 76] for i in range(0, len(encoded), 76)]
        text = "key:\n" + line_end.join(lines) + "\nend"
        crossing = (5, 0, 5 + len(line_end.join(lines[:2])))
        whole = (5, 0, 5 + len(line_end.join(lines)))
        assert (crossing if data == plain.encode() else whole) in find_secrets(text)[1]


def test_plain_secrets(docs):
    key = "AKIA" + "Z" * 16
    text = f"é PassWD: '{'x' * 6}' token=ab api-key= secret:12345 {key} {'0a' * 12} ſecret=abcdefgh"
    rows = {r.doc_id: r for r in secret_spans(docs((1, text), (2, None), (3, ""), (None, "a" * 300_000))).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[1].base] == [("assign", "PassWD: 'xxxxxx"), ("access", key), ("hex", "0a" * 12)]
    assert rows[2].spans == rows[3].spans == []
    assert [(s.start, s.end) for s in rows[None].base] == [(0, 300_000)]
    assert secret_spans(docs()).count() == 0
