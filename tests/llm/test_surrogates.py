"""Surrogates of invented personal data."""

import itertools
import re

from lakestats.llm import surrogates
from tests.llm.texts import by_id, table

KEY = b"test key"
TEXT = ("Write to jane.doe@mail.example.com or call +1 (212) 555-0147, says Mrs Jane Miller. "
        "Host 10.20.30.40 took card 4111 1111 1111 1111. Und.34@mail7.example.com")


def test_all_kinds_change_and_keep_their_format():
    text, mentions = surrogates.replace(TEXT, KEY)
    assert [kind for kind, _, _ in mentions] == ["email", "phone", "name", "ip", "card", "email"]
    for kind, old, new in mentions:
        assert old not in text and new in text and old != new
        if kind in ("phone", "card"):
            assert re.sub(r"\d", "9", old) == re.sub(r"\d", "9", new)
    by_kind = {kind: new for kind, _, new in mentions}
    assert by_kind["name"].startswith("Mrs ") and by_kind["name"].split()[1] in surrogates.GIVEN_NAMES["female"]
    assert surrogates._luhn(re.sub(r"\D", "", by_kind["card"])) == 0
    assert all(0 <= int(part) < 256 for part in by_kind["ip"].split("."))


def test_names_are_replaced_wherever_they_stand():
    # Made-up people.
    text = ("Schmidt came late. Then Frau Maria Schmidt spoke. Maria Schmidt left, SCHMIDT stayed, Marias hat "
            "and Schmidt's coat too. Frau Schmidt met the Dr. The others and the Schmidtke family left. The end.")
    new, mentions = surrogates.replace(text, KEY)
    given, family = next(n for _, o, n in mentions if o == "Frau Maria Schmidt").split()[1:]
    assert new.startswith(f"{family} came late. Then Frau {given} {family} spoke. {given} {family} left, "
                          f"{family.upper()} stayed, {given}s hat and {family}'s coat too. Frau {family} met the Dr. ")
    assert new.endswith(" others and the Schmidtke family left. The end.")
    assert surrogates.replace("Frau Maria Schmidt, Frau Maria", KEY)[0] == f"Frau {given} {family}, Frau {given}"


def test_national_phone_numbers():
    phones = ["212-555-0147", "212.555.0147", "1-212-555-0147", "030 1234567", "030/1234567", "0171 234 5678",
              "020 7946 0958", "01 23 45 67 89", "01.23.45.67.89", "612 34 56 78", "01712345678"]
    for phone in phones:
        new, mentions = surrogates.replace(f"Call {phone}, or {phone}.", KEY)
        assert [(kind, old) for kind, old, _ in mentions] == [("phone", phone)] * 2, phone
        assert phone not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {phone}, or {phone}.")
    other = "On 01.02.2024 10:30, 2024-01-05 and 05-06-2023 it sold 612 345 678 pieces, 1,234,567.89 in all, 0.123456789."
    assert surrogates.replace(other, KEY) == (other, [])


def test_permutation_keeps_distinct_strings_distinct():
    shapes = ["".join(t) for t in itertools.product("0123456789", repeat=3)]
    assert sorted(surrogates.permuted(s, KEY) for s in shapes) == shapes
    assert surrogates.permuted("Àb9-ж", KEY) != surrogates.permuted("Àb9-ж", b"another")


def test_documents(spark):
    docs = table(spark, [TEXT, None, "", "Nothing private here.", f"Again: {TEXT}",
                         "8.8.8.8 7536784127813050 4845168114407329"])
    rows = by_id(surrogates.surrogate_texts(docs, KEY))
    assert rows[1].text is None and rows[2].text == "" and rows[3].text == "Nothing private here."
    assert rows[4].text == f"Again: {rows[0].text}"  # the same entities in every document
    assert (rows[5].n_ip, rows[5].n_card) == (1, 2)
    assert surrogates.collisions(docs, KEY).count() == 0
    new = surrogates.with_surrogates(docs, KEY)
    assert new.dtypes == docs.dtypes
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in new.collect())
    assert surrogates.with_surrogates(docs.limit(0), KEY).count() == 0


def test_no_collisions_among_many(spark):
    docs = table(spark, [f"u{k}@a{k % 7}.example.org 10.0.{k // 200}.{k % 200} +49 30 {100000 + k}"
                         for k in range(900)])
    assert surrogates.collisions(docs, KEY).count() == 0
