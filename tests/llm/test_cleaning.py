"""Line rules, test passages and personal data against plain Python."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from safetyloom.llm import decontamination, line_cleaning, personal_data
from tests.llm.texts import documents, odd_texts

WORD = re.compile("[^\x20\x09-\x0D]+")


def _repeated(words):
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)})


def test_text_counts(spark):
    texts = odd_texts(400) + ["a b c d e f g h i " * 3, "a b c d e f g h\nz\na b c d e f g h\n \n \nz"]
    for row in line_cleaning.clean_lines(documents(spark, texts, kept="clash")).collect():
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == _repeated(words)


def test_bad_lines_go_and_good_documents_stay(spark):
    prose = "\n".join(f"Sentence {i} tells of bridge {i * 7}, which crosses river {i * 3}." for i in range(6))
    menu = "Home | About | News | Contact | Login\n" * 9
    first, second = line_cleaning.clean_lines(documents(spark, [prose + "\n" + menu[:37], menu + prose[:150]])).orderBy("doc_id").collect()
    assert first["kept"] and first["clean_text"] == prose
    assert not second["kept"]


def test_littered_lines_and_notices_go(spark):
    # Made-up lines, the littered ones corrupted on purpose.
    bad = ["the# river* runs$ past% the& old mill.", "a ### b $$$ c *** d &&& end.", "BUY!! IT!! NOW!! OR!! NEVER.", "All rights reserved.", "Released under the MIT License.",
           "Licensed under CC BY-NC 4.0.", "Copyright (c) 2021 The Authors"]
    good = ["Shares rose 5% to 7% and 9% at $30 or $40.", "# A heading", "**Note** that this line is fine.", "He was released under the old bridge."]
    lines = documents(spark, bad + good).orderBy("doc_id").select(line_cleaning.bad_line(F.col("text"))).collect()
    assert [r[0] for r in lines] == [True] * len(bad) + [False] * len(good)


def test_reordered_passages_are_found(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    items = [" ".join(word() for _ in range(30)) for _ in range(3)] + ["too short", None]
    a = items[0].split()
    texts = ["intro " + items[1] + " end", " ".join(a[15:] + ["and", "then"] + a[:15]).upper(), " ".join(a[:10]), None, "", items[2]]
    found = decontamination.find_leaks(documents(spark, texts), documents(spark, items).withColumnRenamed("doc_id", "item_id"), block_items=2).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_tiles"]) for r in found) == [(0, 1, 1), (1, 0, 2), (5, 2, 1)]
    assert all(r["coverage"] == 1.0 for r in found)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns(spark):
    # Invented numbers and addresses.
    parts = [*"ab1 2345.-@+()_é😀\n", "4539578763621486", "1.2.3.4", "a@b.co", "+1 (555) 123-4567", "255", "00"]
    draw = random.Random(3)
    texts = [None, "", "a" * 3000, "1" * 3000, "a@b" + ".c" * 500] + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(800)]
    for row in personal_data.find_personal_data(documents(spark, texts, spans="clash")).collect():
        expected = [(i, m.start(), m.end()) for i, kind in enumerate(PATTERNS)
                    for m in re.finditer(PATTERNS[kind], row["text"] or "") if _valid(kind, m[0])]
        assert [tuple(s) for s in row["strict_spans"]] == expected
        assert set(row["strict_spans"]) <= set(row["spans"])


def test_redaction(spark):
    # Invented numbers and addresses.
    texts = [f"é write to user{i}@mail.example.com or +1 (555) 123-45{i:02d} now" for i in range(60)] + [None, "nothing here"]
    rows = personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert {r["text"] for r in rows[:60]} == {"é write to [EMAIL] or [PHONE] now"}
    assert [r["text"] for r in rows[60:]] == [None, "nothing here"]


def _card(number):
    """A made-up card number with a right check digit."""
    body = f"4{number * 7919 % 10 ** 14:014d}"
    return next(c for c in (body + str(d) for d in range(10)) if _valid("card", c))


def test_cards_side_by_side_are_added_whatever_the_size(spark):
    # Invented numbers and addresses.
    pair = f"{_card(1)} {_card(2)}"
    for size in (3, 4000):
        other = [f"mail {'abcdefghijkl'[i % 12:]}@example.com, host 10.0.{i % 250}.7, card {_card(i + 5)}, call +1 (555) 123-{i:04d}" for i in range(size)]
        found = personal_data.find_personal_data(documents(spark, [f"paid {pair} twice", *other])).filter("doc_id = 0").first()
        assert found["strict_spans"] == [] and [tuple(s) for s in found["spans"]] == [(2, 5, 21), (2, 22, 38)]


def test_written_out_addresses_are_added(spark):
    # Invented addresses.
    genuine = ["anna (at) example (dot) com", "b.jones[at]mail.example.org", "anna (at) example.de", "anna at example dot com"]
    ordinary = ["the sale (at) 3.50 each", "we meet (at) noon . Bring food", "a party (at) home.Everybody came", "look at example.com today"]
    rows = personal_data.redact(documents(spark, [f"so {a}. Then" for a in genuine] + ordinary)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["so [EMAIL]. Then"] * len(genuine) + ordinary


def test_phone_numbers_without_plus_are_added(spark):
    # Invented numbers.
    genuine = ["(555) 123-4567", "0044 20 7946 0958", "555-123-4567", "020 7946 0958"]
    ordinary = ["on 05.03.2021 it rained", "order no. 555-123-4567 came", "Science (1998) 1234-1245", "rows 100 200 3000 400", "é 12 345"]
    texts = [f"é ask {n}, or not" for n in genuine] + [f"tel. 01 23 45 67 89 or +1 (555) 123-4567 {_card(3)}"] + ordinary
    rows = personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["é ask [PHONE], or not"] * len(genuine) + ["tel. [PHONE] or [PHONE] [CARD]"] + ordinary


def test_items_with_one_opening_cost_no_more_than_others():
    opening = "which of the following statements "
    items = decontamination.TestItems([(i, opening + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(20_000)], 5)
    began = time.perf_counter()
    assert items.leaked_into(opening + "is true", 0.5) == []
    assert [leak[0] for leak in items.leaked_into(opening + " ".join(f"w7x{k}" for k in range(12)), 0.5)] == [7]
    assert time.perf_counter() - began < 1


def test_personal_data_learns_from_every_strict_span(spark):
    # Made-up addresses, more than the practice examples.
    spans = spark.range(40_000).selectExpr("0 AS kind", "concat('user', id, '@example.org') AS text", "'mail ' AS before", "' ' AS after")
    lessons = personal_data._lessons(spans).groupBy("strict").agg({"n": "sum", "weight": "sum", "*": "count"}).collect()
    known = {row["strict"]: row for row in lessons}
    assert known[True]["sum(n)"] == 40_000 and known[True]["count(1)"] < 100
    assert known[True]["sum(weight)"] == pytest.approx(known[False]["sum(n)"]) == known[False]["sum(weight)"]
