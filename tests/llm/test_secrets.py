"""All credentials in this file are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from dimforge.llm.secrets import base_spans, find_secrets, joined, linked_spans

KEY = "k3yKk3yKk3yKk3yKk3yKk3yKk3yKk3yKk3yKk3yK"


def found(text):
    return [(kind, text[a:b]) for a, b, kind in base_spans(text)]


def test_fixed_patterns():
    assert found('Password = "abcdefgh" and') == [("assign", 'Password = "abcdefgh')]
    assert found("token: short and token: notshort1") == [("assign", "token: notshort1")]
    assert found("token=api_key: longvalue123") == []  # the first match takes the second name
    assert found("paſſword=abcdefgh1") == []  # only plain letters have two cases
    assert found("é AKIA0123456789AB AKIASHORT") == [("access", "AKIA0123456789AB")]
    assert found("0" * 31 + " " + "ab" * 16) == [("hex", "ab" * 16)]
    secret = "secret=" + "0a" * 20
    assert found(secret) == [("assign", secret), ("hex", "0a" * 20)]


def linked(text):
    return [(kind, text[a:b]) for a, b, kind in linked_spans(text, base_spans(text))]


def test_weak_parts_need_a_complement_in_their_scope():
    assert linked(f"see {KEY} here") == []
    assert linked("user = alice99 is here") == []
    assert linked(f"user = alice99 {KEY}") == [("identifier", "user = alice99"), ("secret", KEY)]
    assert linked(f"user = alice99\n\n{KEY}") == []
    assert linked(f"user = alice99 {'far ' * 60}{KEY}") == [("identifier", "user = alice99"), ("secret", KEY)]
    assert linked(f"user = alice99 {'far ' * 60}\n\n{KEY}") == []
    assert linked(f"{KEY} at https://db.example/x") == [("secret", KEY), ("address", "https://db.example/x")]
    assert linked("password: hunter2222x https://db.example/x") == [("address", "https://db.example/x")]
    assert linked("user = alice99 at https://db.example/x") == []


def test_frame_and_joined_spans(rows):
    text = "token=" + "0a" * 20
    out = find_secrets(rows([(1, text, 1), (2, None, 1), (3, "", 1), (3, "x " * 50_000, 1)],
                            "doc_id int, text string, secrets int")).select("doc_id", joined(F.col("secrets.base")).alias("s"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "assign:0:46,hex:6:46"), (2, ""), (3, ""), (3, "")]


def test_keys_of_any_length_and_alphabet():
    rng = random.Random(4)
    letters = string.ascii_letters + string.digits + "-_"
    for length in (24, 32, 44, 64, 86):
        for end in ("", "=", "=="):
            key = "".join(rng.choices(letters, k=length)) + end
            assert linked(f"client_id: shop77 and {key} here") == [("identifier", "client_id: shop77"), ("secret", key)]
    for name in ("getting-started-with-the-shop", "AbstractCustomerAccountFactory", "some_long_function_name_2", "2024-01-02-release-notes"):
        assert linked(f"client_id: shop77 and {name} here") == []


def test_one_string_is_one_part():
    playlist = "https://video.example/watch?list=PLx0sYbCqOb8TBPRdmBHs5Iftvv9TPboYG"
    assert linked(f"see {playlist}") == []
    assert linked(f"see {playlist} {KEY}") == [("address", playlist), ("secret", KEY)]
    login = "postgres://shop:k3yK9xQ2pL7m@db.example/x"
    assert linked(f"at {login}") == [("address", login)]


def test_any_blank_line_ends_a_paragraph():
    for blank in ("\n\n", "\r\n\r\n", "\n \t\n", "\r\r"):
        assert linked(f"user = alice99{blank}{KEY}") == []
    for line_break in ("\n", "\r\n", "\r", "\n  "):
        assert len(linked(f"user = alice99{line_break}{KEY}")) == 2


def test_fixed_patterns_in_random_texts():
    rng = random.Random(9)
    pieces = ["password", "TOKEN", "api_key", "Api key", "apikey", "secret", "passwd", '"', "'", " ", "  ", "=", ":", "\t", "é",
              "AKIA", "AKIA" + "B7" * 6, "0123456789abcdef", "deadbeef" * 4, "A1b2", "x/y+z.==", "_-", "\n", "token=", "1234567"]
    name = "(" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n)
                          for n in ("password", "passwd", "secret", "token", "apikey", "api_key")) + ")"
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 16)))
        want = [(m.start(), m.end(), "assign") for m in re.finditer(
            name + r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert base_spans(text) == sorted(want, key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))


def test_empty_table(rows):
    assert find_secrets(rows([], "doc_id int, text string")).collect() == []
