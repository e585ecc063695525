"""Pseudonyms keep formats and checksums, link equal values and map back. All values are made up for the test."""

from __future__ import annotations

import re

from lakestar.llm import pseudonyms as p

CARD, BAD_CARD = "4111 1111 1111 1111", "4111111111111112"


def luhn(s):
    d = [int(x) for x in re.sub(r"\D", "", s)[::-1]]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def iban_ok(s):
    s = s.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def run(spark, rows, **kw):
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_replaced string")
    return {r.doc_id: r for r in p.pseudonymise(docs, "key", **kw).collect()}


def test_formats_links_and_way_back(spark):
    values = {
        "card": CARD,
        "iban": "DE89 3704 0044 0532 0130 00",
        "ip": "192.168.7.250",
        "date": "1984-02-29",
        "dots": "29.02.1984",
        "slash": "2/29/1984",
        "ssn": "078-05-1120",
        "phone": "+1 (523) 555-7040",
        "mail": "Ann.Example.07@mail4.example.com",
    }
    texts = [f"é {v}, then {v}." for v in values.values()] + [" | ".join(values.values())]
    got = run(spark, [(i, t, None) for i, t in enumerate(texts)])
    new = {}
    for i, (kind, v) in enumerate(values.items()):
        first, second = re.fullmatch(r"é (.*), then (.*)\.", got[i].text).groups()
        assert first == second != v and got[i].n_replaced == 2, (kind, got[i].text)
        if kind not in ("ip", "slash"):
            assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", first))) == re.sub(
                "[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", v))
            )
        new[kind] = first
    assert got[len(values)].text == " | ".join(new.values())
    assert luhn(new["card"]) and iban_ok(new["iban"]) and new["mail"].endswith("@mail4.example.com")
    assert new["dots"] == ".".join(reversed(new["date"].split("-")))
    assert all(int(x) < 256 for x in new["ip"].split("."))
    back = run(spark, [(i, r.text, None) for i, r in got.items()], back=True)
    assert [back[i].text for i in range(len(texts))] == texts


def test_invalid_values_and_odd_rows_stay(spark):
    texts = [BAD_CARD, "300.1.2.3", "2023-02-30", "DE00 3704 0044 0532 0130 00", None, "", "no numbers", "x" * 100_000, "1.2.3", "12345"]
    got = run(spark, [(i, t, "old") for i, t in enumerate(texts)])
    assert [(got[i].text, got[i].n_replaced) for i in range(len(texts))] == [(t, 0) for t in texts]


def test_is_a_permutation(spark):
    dates = spark.sql("select id as doc_id, cast(date_add(date'1999-01-01', cast(id as int)) as string) as text from range(3000)")
    assert p.pseudonymise(dates, "key").select("text").distinct().count() == 3000


def test_cards_next_to_other_digits_and_long_phones(spark):
    cards = [f"{n:015d}" for n in range(411111111111111, 411111111111151)]
    cards = [c + next(x for x in "0123456789" if luhn(c + x)) for c in cards]
    spaced = [" ".join(c[i : i + 4] for i in range(0, 16, 4)) for c in cards]
    texts = [f"{c} 03/25" for c in spaced] + [f"{c} 123" for c in cards] + [f"7 {c}." for c in spaced]
    phones = ["+49 1512 3456789", "+4915123456789", "+49 1512 34567890"]
    got = run(spark, [(i, t, None) for i, t in enumerate(texts + phones)])
    for i, t in enumerate(texts + phones):
        assert got[i].n_replaced == 1 and got[i].text != t and re.sub("[0-9]", "9", got[i].text) == re.sub("[0-9]", "9", t)
        assert i >= len(texts) or (spaced + cards + spaced)[i] not in got[i].text
    assert got[len(texts)].text.startswith("+49 ")
    back = run(spark, [(i, r.text, None) for i, r in got.items()], back=True)
    assert [back[i].text for i in range(len(got))] == texts + phones


def test_very_long_addresses(spark):
    # Made up for the test: repeated groups of a pattern must not use up the stack.
    texts = ["x@" + "a." * 100_000 + "a", "ann@" + "b" * 100_000 + ".org", "c" * 100_000 + "@d.org"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    out = p.pseudonymise(docs, "key").collect()
    assert [len(r.text) for r in out] == [len(t) for t in texts]
    assert out[0].text.endswith("@" + "a." * 100_000 + "a")
