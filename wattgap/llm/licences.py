"""Find licence notices and identifiers in texts, and judge what they allow."""

from __future__ import annotations

import re
import string
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose places are counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices. They add labels only.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely a text under each licence may be reused, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 1.0, "isc": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
#: Of a licence that isn't in the list, and what an exception adds to a licence.
UNKNOWN, EXCEPTION = 0.2, 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Every octet that isn't part of a word becomes a blank; A-Z become a-z.
_WORD = string.digits + string.ascii_lowercase
_FOLD = bytes(ord(chr(i).lower()) if i > 127 or chr(i).lower() in _WORD else 32 for i in range(128)) + bytes(range(128, 256))


def label_of(identifier: str) -> str:
    """The family of an SPDX identifier: ``GPL-2.0-only`` is gpl, ``CC-BY-SA-4.0`` is cc-by-sa."""
    return re.sub(r"(-v?[0-9][0-9.]*)?(-(only|or-later|clause|universal|international))*\+?$", "", identifier.lower()).removesuffix("-1.0")


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The labels in a licence expression and the freedom it leaves; None if it isn't well formed.

    A shunting-yard parser: ``with`` binds tightest, then ``and``, then ``or``.
    The reader may choose between the sides of ``or`` and must meet both sides
    of ``and``; an exception makes a licence somewhat freer.
    """
    values, waiting, wants_value = [], [], True

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((left[0], min(1.0, left[1] + EXCEPTION)))
        else:
            left[0].update(right[0])
            values.append((left[0], (max if sign == "or" else min)(left[1], right[1])))

    for token in re.findall(r"[()]|[^\s()]+", expression):
        sign = token.lower()
        if (sign in PRECEDENCE or token == ")") == wants_value:
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif sign in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[sign]:
                apply()
            waiting.append(sign)
            wants_value = True
        else:
            label = label_of(token)
            values.append(({label}, FREEDOM.get(label, UNKNOWN)))
            wants_value = False
    if wants_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _expression_at(line: str) -> tuple[set[str], float] | None:
    """The longest well-formed expression that a line begins with.

    One pass finds the last place where an expression was complete.
    """
    complete, depth, wants_value = 0, 0, True
    for token in re.finditer(r"[()]|[^\s()]+", line):
        joins = token[0].lower() in PRECEDENCE
        if (joins or token[0] == ")") == wants_value:
            break
        depth += (token[0] == "(") - (token[0] == ")")
        if depth < 0:
            break
        wants_value = joins or token[0] == "("
        if not wants_value and not depth:
            complete = token.end()
    return evaluate(line[:complete]) if complete else None


def scan_text(text: str | None) -> dict:
    """What ``scan_licences`` returns for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, freedom, at, seen = [], set(), set(), [], 0, 0
    tagged = False
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1  # of the blank before the phrase
        if phrase in PHRASES:
            # Matches come in the order of their ends, so a longer one may begin before the last.
            seen = seen + line.count(" ", at, start) if start >= at else seen - line.count(" ", start, at)
            at = start
            places.append(seen)
            base.add(PHRASES[phrase])
        tagged |= phrase == TAG
        if phrase != TAG:
            label = PHRASES.get(phrase) or NOTICES[phrase]
            labels.add(label)
            freedom.append(FREEDOM[label])
    if tagged:
        for found in re.finditer(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)", text):
            if value := _expression_at(found[1]):
                labels |= value[0]
                freedom.append(value[1])
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": min(freedom, default=0.0),
    }


def scan_licences(text: Column) -> Column:
    """Licence notices in a text, as a struct.

    ``n_words`` counts words (digits, letters and everything beyond ASCII, A-Z
    in lower case), ``n_base`` the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the first words of the first and last of them, or null.
    ``base_labels`` come from ``PHRASES`` alone, ``labels`` also from other
    notices and from ``SPDX-License-Identifier`` lines. ``score`` tells how
    freely the text may be reused under all that it states, from 0 to 1; it is
    0 without a notice. A null text counts as empty.
    """

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t) for t in texts])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
