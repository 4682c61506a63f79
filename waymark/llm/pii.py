"""Replace personal data by surrogates of the same type, gender, script and format.

Every surrogate is a keyed permutation of the values that have the same format: letters stay letters
of their script, digits stay digits, separators stay where they are. One value has the same
surrogate everywhere, so mentions still refer to each other, and two values of one format never get
the same one, without a shared table. Values that break a format's own rule (a card's check digit, an
octet above 255) are stepped over, which keeps the permutation one-to-one. ``collisions`` checks
that over a whole corpus.

A person is found by a title or a listed given name before a capitalised word. Each part of that name is
then replaced wherever the same text has it. Names that never stand so in a text are not found.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import per_text
from waymark.sources.landing import ship_package

# Given names by gender and script. A name is replaced by another of its list.
GIVEN_NAMES = {
    "female": "Mary Anna Laura Emma Julia Sarah Maria Sophie Claire Alice Elena Carmen Lucia Ingrid Heidi Greta Chloe Camille Ines Pilar Linda Susan Karen Nancy Helen Sandra Donna Carol Ruth Sharon",
    "male": "John James Robert Michael David Thomas Daniel Paul Mark George Peter Pierre Jean Louis Hans Klaus Jürgen Stefan Carlos Miguel Juan Pablo Diego Luis Antoine Henri Kevin Brian Steven Andrew",
    "female Cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    "male Cyrillic": "Иван Сергей Алексей Дмитрий Андрей Михаил Николай Павел Владимир Юрий",
}
# Letters that may stand for each other: vowels and consonants of each script, and accented letters.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a} | {c.upper(): a.upper() for a in ALPHABETS[1:] for c in a}


def permute(n: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed one-to-one map of ``range(size)``: a Feistel network that steps over numbers beyond ``size``."""
    if size < 2:
        return n
    half = max(1, (size.bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = n >> half, n & mask
        for turn in range(8):
            data = b"%d|%s|%d" % (turn, tweak.encode(), right)
            left, right = right, left ^ int.from_bytes(blake2b(data, key=key, digest_size=32).digest(), "big") & mask
        n = left << half | right
        if n < size:
            return n


BLOCK = 64  # letters of a long value that are mixed together; a round of ``permute`` mixes 256 bits


def reshape_long(value: str, key: bytes, kind: str) -> str:
    """The surrogate of a value of any length, block by block; each block's depends on all before it."""
    parts, before = [], ""
    for at in range(0, len(value), BLOCK):
        block = value[at : at + BLOCK]
        parts.append(reshape(block, key, kind + before))
        before = blake2b((before + block).encode(), key=key, digest_size=16).hexdigest()
    return "".join(parts)


def reshape(value: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """The surrogate of ``value`` among the values of the same format for which ``valid`` holds (if up to ``BLOCK`` long)."""
    if len(value) > BLOCK:
        return reshape_long(value, key, kind)
    groups = [_ALPHABET_OF.get(c) for c in value]
    size = 1
    for g in groups:
        size *= len(g) if g else 1
    tweak = kind + "".join("\0" + g[0] if g else c for g, c in zip(groups, value))
    n = 0
    for g, c in zip(groups, value):
        n = n * len(g) + g.index(c) if g else n
    while True:
        n = permute(n, size, key, tweak)
        rest, out = n, []
        for g, c in zip(reversed(groups), reversed(value)):
            if g:
                rest, digit = divmod(rest, len(g))
            out.append(g[digit] if g else c)
        made = "".join(reversed(out))
        if valid(made):
            return made


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[0::2]) % 10 == sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) * 9 % 10


def octets(address: str) -> bool:
    return all(int(p) < 256 and str(int(p)) == p for p in address.split("."))


def _card(value: str, key: bytes) -> str:
    return value[0] + reshape(value[1:], key, "card" + value[0], lambda v: luhn(value[0] + v))


def _phone(value: str, key: bytes) -> str:
    """The country code stays; area and number change."""
    head = re.match(r"\+\d{1,3}[ .-]|", value)[0]
    return head + reshape(value[len(head) :], key, "phone" + head)


def _email(value: str, key: bytes) -> str:
    """The local part and the host's name change; the top-level domain stays."""
    local, _, host = value.rpartition("@")
    name, dot, top = host.rpartition(".")
    return f"{reshape(local, key, 'local')}@{reshape(name, key, 'host')}{dot}{top}"


@lru_cache
def _next_names(key: bytes) -> dict[str, str]:
    """For each listed name the next one of its list, in a keyed order: one-to-one, and never the name itself."""
    found = {}
    for pool in map(str.split, GIVEN_NAMES.values()):
        order = sorted(pool, key=lambda n: blake2b(n.encode(), key=key).digest())
        found |= dict(zip(order, order[1:] + order[:1]))
    return found


def _person(value: str, key: bytes) -> str:
    """Each given name becomes one of the same gender and script, each surname one of the same letters' kinds.

    Surnames step over the listed given names, so that no two names share a surrogate.
    """

    def one(m: re.Match) -> str:
        if m[0] in TITLES:
            return m[0]
        listed = _next_names(key)
        return listed.get(m[0]) or reshape(m[0], key, "surname", lambda v: v not in listed)

    return re.sub(r"[^\W\d_]+", one, value)


TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][^\W\d_]+"
# Kinds of personal data: a cheap test of the text, a pattern, what must hold, and the surrogate.
# The group "v" is what is replaced; without it the whole match is.
KINDS: dict[str, tuple] = {
    "email": ("@", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}", None, _email),
    "secret": (
        None,
        r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s?[=:]\s?[\"']?)(?P<v>[A-Za-z0-9+/_.-]*[0-9][A-Za-z0-9+/_-]{5,})",
        None,
        lambda v, key: reshape(v, key, "secret"),
    ),
    "access_key": ("A", r"\b(?:AKIA|ASIA)(?P<v>[A-Z0-9]{12,20})\b", None, lambda v, key: reshape(v, key, "access")),
    "ip": (None, r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", octets, lambda v, key: _address(v, key)),
    "ssn": ("-", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", None, lambda v, key: reshape(v, key, "ssn")),
    "iban": (None, r"\b[A-Z]{2}(?P<v>\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b", None, lambda v, key: reshape(v, key, "iban")),
    "card": (None, r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", luhn, _card),
    "phone": (
        None,
        r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])",
        None,
        _phone,
    ),
}
_FOUND = {k: re.compile(p) for k, (_, p, _, _) in KINDS.items()}
_PERSON = re.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\b\.? (?:{_CAPITAL})(?: {_CAPITAL})?|(?:{'|'.join(n for v in GIVEN_NAMES.values() for n in v.split())}) {_CAPITAL})"
)
_NAME_PART = re.compile(rf"\b{_CAPITAL}")
# Words that may follow a name with a capital, or a title, and are no part of it.
_NO_NAMES = frozenset(
    "The And But Or If In On At Of To For From By With As He She It They We You His Her Their This That These Those Is Was Who When Where What Why How Not No Yes After Before "
    "Der Die Das Und Ein Eine Er Sie Es Wir Ist In Im Am Von Mit Le La Les Et Un Une Il Elle De Des Du El Los Las Una En Y Del Он Она Они Это Но Не На По".split()
)
_DIGIT = re.compile(r"\d")


def _address(value: str, key: bytes) -> str:
    """An IP address as a number below 2^32, so that every address has a partner."""
    n = 0
    for part in value.split("."):
        n = n * 256 + int(part)
    n = permute(n, 1 << 32, key, "ip")
    return ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the personal data in a text, in order and without overlaps."""
    text, found = text or "", []
    numbers = _DIGIT.search(text)
    for kind, (sign, _, holds, _) in KINDS.items():
        if kind != "email" and not numbers or sign and sign not in text:
            continue
        for m in _FOUND[kind].finditer(text):
            span = m.span("v") if "v" in m.re.groupindex else m.span()
            if holds is None or holds(text[slice(*span)]):
                found.append((*span, kind))
    people = list(_PERSON.finditer(text))
    found += [(*m.span(), "person") for m in people]
    parts = {p for m in people for p in _NAME_PART.findall(m[0])} - _NO_NAMES - set(TITLES)
    if parts:
        found += [(*m.span(), "person") for m in _NAME_PART.finditer(text) if m[0] in parts]
    found.sort(key=lambda f: (f[0], -f[1]))
    kept, end = [], 0
    for f in found:
        if f[0] >= end:
            kept.append(f)
            end = f[1]
    return kept


def surrogate(value: str, kind: str, key: bytes) -> str:
    return _person(value, key) if kind == "person" else KINDS[kind][3](value, key)


def replace(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, str, str]]]:
    """The text with surrogates, and ``(kind, value, surrogate)`` of each replacement."""
    found, parts, at = [], [], 0
    for start, end, kind in entities(text):
        value = text[start:end]
        made = surrogate(value, kind, key)
        found.append((kind, value, made))
        parts += [text[at:start], made]
        at = end
    return ("".join([*parts, text[at:]]) if found else text), found


def pseudonymise(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, n_entities, kinds, text`` for every row of ``docs``, personal data replaced.

    ``key`` decides the surrogates; keep it secret. Texts without personal data stay exactly as they
    are, null included. Repeated rows stay repeated; other columns are not read.
    """
    ship_package(spark)
    secret = key.encode()

    def change(text: str | None) -> dict:
        new, found = replace(text, secret)
        return {"n_entities": len(found), "kinds": sorted({k for k, _, _ in found}), "changed": new if found else None}

    # Only changed texts come back from Python.
    made = per_text(change, "struct<n_entities:int,kinds:array<string>,changed:string>")
    done = docs.select("doc_id", "text", made("text").alias("m"))
    return done.select("doc_id", "m.n_entities", "m.kinds", F.coalesce("m.changed", "text").alias("text"))


def collisions(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``kind, surrogate, originals`` where different values got the same surrogate; empty when all is well."""
    ship_package(spark)
    secret = key.encode()
    pairs = per_text(
        lambda t: [{"kind": k, "value": v, "surrogate": s} for k, v, s in replace(t, secret)[1]],
        "array<struct<kind:string,value:string,surrogate:string>>",
    )
    each = docs.select(F.explode(pairs("text")).alias("p")).select("p.*").distinct()
    return each.groupBy("kind", "surrogate").agg(F.count("*").alias("originals")).filter("originals > 1")
