"""Personal data replaced by keyed surrogates of the same type and format.

Every surrogate comes from a keyed permutation of the strings of one shape:
digits stay digits, vowels vowels, capitals capitals, letters in their script.
So equal entities get equal surrogates in every document (coreference), and
different ones stay different, without a table of all entities. ``collisions``
checks this over a corpus.

Found are e-mail addresses, IPv4 addresses, phone numbers in international and
common national formats, payment card numbers, and names after a title. A name
found so is replaced wherever it stands in the same text, whole or in part. Given
names that are listed turn into names of the same gender; after other given names
the last letter, which often marks gender, stays. Ten digits without a separator
are a phone number only after a leading zero.

Null texts stay null, texts without personal data stay as they are, and other
columns are untouched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lakestats.llm.batches import bound_batches

GIVEN_NAMES = {
    "female": "Anna Maria Sophie Julia Laura Emma Clara Elena Lucia Carmen Marie Camille Alice "
              "Emily Sarah Jane Mary Linda Susan Karen Ingrid Petra Sabine Monika",
    "male": "John James Robert Michael David Thomas Peter Paul Martin Daniel Hans Klaus Stefan "
            "Juan Carlos Pedro Miguel Luis Pierre Jean Louis Henri Antoine Marc",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Sr Sra Monsieur Madame Mme"
#: Words that open a sentence after an abbreviated title, or link the parts of a
#: name; alone they are no mention of anybody.
NO_NAMES = frozenset(
    "A An And As At But By For From He Her His I If In It My No Of On Or She So That The Then There "
    "They This To We What When Who You Aber Als Am Auf Das Dem Den Der Die Ein Eine Er Es Für Ich Im "
    "Mit Sie Und Van Vom Von Wir Zu Zum Al Con De Del El En La Las Los Por Que Se Su Un Una Y Au Ce "
    "Dans Des Du Elle Est Et Il Je Le Les Nous Par Pour Une".split())
#: Letters that replace one another. Each string is one class; capitals follow.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâáäãéèêëíîïóôöõúùûü", "çñß",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιοωυ", "βγδζθκλμνξπρστφχψ")

_CLASS = {c: (letters, k) for base in ALPHABETS for letters in {base, base.upper()}
          if len(letters) == len(base) for k, c in enumerate(letters)}
_TITLES = TITLES.split()
#: Texts with neither these nor a title hold nothing to replace.
_HINT = re.compile(r"[@\d]")
_LETTER = r"[^\W\d_]"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\))(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    # 212-555-0147; 01 23 45 67 89 and 612 34 56 78; 030 1234567; 01712345678
    r"|(?<![\w+])(?<!\d[./-])(?:(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}"
    r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|[6-9]\d\d(?:(?: \d\d){3}|(?:-\d\d){3})"
    r"|(?=(?:\d[ /-]?){9,12}(?!\d))0[1-9]\d{1,3}[ /-]\d{2,8}(?:[ -]\d{2,4}){0,3}"
    r"|0[1-9]\d{8,9})(?![./-]?\d))"
    r"|(?P<card>(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d))"
    rf"|(?P<name>\b(?:{'|'.join(_TITLES)})\.?\x20{_LETTER}+(?:[ -](?=[^\W\d_a-zà-ÿ]){_LETTER}+){{0,2}})")


def permuted(text: str, key: bytes, keep: int = 0) -> str:
    """A keyed permutation of the strings of one shape. Each step shifts one
    character by an amount drawn from all the others, so it can be undone and
    no two strings of a shape share a result. The last ``keep`` characters and
    those in no alphabet stay."""
    chars = list(text)
    places = [k for k in range(len(chars) - keep) if chars[k] in _CLASS]
    for turn in range(2):
        for k in places:
            letters, index = _CLASS[chars[k]]
            chars[k] = ""
            draw = hashlib.blake2b(f"{turn}:{k}:{''.join(chars)}".encode(), key=key, digest_size=8)
            chars[k] = letters[(index + int.from_bytes(draw.digest(), "big")) % len(letters)]
    return "".join(chars)


def _luhn(digits: str) -> int:
    """The sum that a valid card number brings to a multiple of ten."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10


def _card(text: str, key: bytes) -> str:
    """Keeps the grouping and whether the check digit is right."""
    head = permuted(text[:-1], key)
    digits = re.sub(r"\D", "", text)
    rest = _luhn(digits) - _luhn(re.sub(r"\D", "", head) + "0")
    return head + str(rest % 10)


def _ip(text: str, key: bytes) -> str:
    """A keyed permutation of the 2**32 addresses: four rounds over two halves."""
    a, b, c, d = map(int, text.split("."))
    left, right = a << 8 | b, c << 8 | d
    for turn in range(4):
        draw = hashlib.blake2b(f"{turn}:{right}".encode(), key=key, digest_size=2).digest()
        left, right = right, left ^ int.from_bytes(draw, "big")
    return f"{left >> 8}.{left & 255}.{right >> 8}.{right & 255}"


def _email(text: str, key: bytes) -> str:
    """A permuted address below the reserved domain .example, so nobody owns it."""
    local, _, host = text.lower().rpartition("@")
    return f"{permuted(local, key)}@{permuted(host, key)}.example"


def _phone(text: str, key: bytes) -> str:
    """The country code or the leading zero stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|0|", text).end()
    return text[:code] + permuted(text[code:], key)


def _name(text: str, key: bytes) -> str:
    """Title kept; a listed given name moves within its own list."""
    title, *names = re.split(r"(?<=\S) ", text)
    out = [title]
    for k, name in enumerate(names):
        listed = next((n for n in map(str.split, GIVEN_NAMES.values()) if name in n), None)
        if k == 0 and len(names) > 1 and listed:
            order = sorted(listed, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
            out.append(order[(order.index(name) + 1) % len(order)])
            continue
        new = name
        first = k == 0 and len(names) > 1
        while new == name or first and any(new in n.split() for n in GIVEN_NAMES.values()):
            new = permuted(new, key, keep=first)
            if new == name:  # nothing in it can change
                break
        out.append(new)
    return " ".join(out)


KINDS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "ip": _ip, "phone": _phone, "card": _card, "name": _name}


def _untitled(names: list[tuple[str, str]]) -> dict[str, str]:
    """Surrogates of the names found after titles and of their parts, longest
    names first, so that a given name stays one when it stands alone."""
    known: dict[str, str] = {}
    for original, new in sorted(set(names), key=lambda n: (-n[0].count(" "), n)):
        (_, old), (_, other) = original.split(" ", 1), new.split(" ", 1)
        pairs = [(old, other), *zip(old.split(" "), other.split(" "))]
        pairs += [p for o, n in pairs[1:] if "-" in o for p in zip(o.split("-"), n.split("-"))]
        for o, n in pairs:
            if o[:1].isupper() and len(o) > 1 and o not in NO_NAMES:
                known.setdefault(o, n)
                known.setdefault(o.upper(), n.upper())
    return known


def replace(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, original, surrogate) per mention."""
    mentions = []
    if not (_HINT.search(text) or any(title in text for title in _TITLES)):
        return text, mentions
    found = [(m.start(), m.end(), m.lastgroup, m.group(), KINDS[m.lastgroup](m.group(), key))
             for m in PATTERN.finditer(text)]
    known = _untitled([(old, new) for _, _, kind, old, new in found if kind == "name"])
    if known:
        names = "|".join(map(re.escape, sorted(known, key=len, reverse=True)))
        # Also before the s of a genitive.
        again = re.compile(rf"(?<!\w)(?:{names})(?=s?(?!\w))")
        ends = [0, *(end for _, end, *_ in found)]
        starts = [*(start for start, *_ in found), len(text)]
        found = [(a, b, kind, old, f"{old.split(' ')[0]} {known[rest]}"
                  if kind == "name" and (rest := old.split(" ", 1)[1]) in known else new)
                 for a, b, kind, old, new in found]
        found += [(m.start(), m.end(), "name", m.group(), known[m.group()])
                  for a, b in zip(ends, starts) for m in again.finditer(text, a, b)]
        found.sort()
    out, done = [], 0
    for start, end, kind, original, new in found:
        out += text[done:start], new
        done = end
        mentions.append((kind, original, new))
    return "".join([*out, text[done:]]), mentions


RESULT = "text string, mentions array<struct<kind:string,original:string,surrogate:string>>"


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the new text and its mentions."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("kind", "original", "surrogate")
        for texts in batches:
            done = [(None, []) if t is None else replace(t, key) for t in texts]
            yield pd.DataFrame({"text": [t for t, _ in done], "mentions": [
                [dict(zip(names, m)) for m in found] for _, found in done]})

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, RESULT).asNondeterministic()(text)


def collisions(docs: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that stand for more than one entity of the corpus, which
    should be none; e-mail addresses count without regard to case."""
    found = docs.select(F.inline(pseudonymised(F.col("text"), key)["mentions"]))
    entity = F.when(F.col("kind") == "email", F.lower("original")).otherwise(F.col("original"))
    return (found.select("kind", "surrogate", entity.alias("original")).distinct()
            .groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals"))
            .where("originals > 1"))


def surrogate_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """Per document its text with surrogates and the number of mentions of each kind."""
    bound_batches(docs.sparkSession)
    new = docs.select("doc_id", pseudonymised(F.col("text"), key).alias("new"))
    return new.select("doc_id", "new.text", *(
        F.size(F.filter("new.mentions", lambda m: m["kind"] == kind)).alias(f"n_{kind}")
        for kind in KINDS))


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents with surrogates in ``text`` and all columns as they were;
    a length column ``n_chars`` follows the new text."""
    bound_batches(docs.sparkSession)
    out = docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out
