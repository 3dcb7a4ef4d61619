"""Address text normalisation as native Spark column expressions.

Spark SQL has no Unicode normalisation function, so the decompositions are
precomputed on the driver with :mod:`unicodedata` and applied on executors as
JVM expressions:

* characters whose folded form is one character or nothing go through a
  single ``translate`` (whole-stage code generation, no Python on executors);
* characters whose folded form is several characters (ligatures such as
  ``ﬁ``, fractions, squared units) are rare; only rows that contain one are
  rewritten character by character, through a literal map or, for Hangul
  syllables, by the formula that gives their letters.

The tables cover the Basic Multilingual Plane and supplementary planes 1, 2
and 14 (``translate`` and ``split`` work on code points).

Four profiles exist and deliberately differ:

* meter: NFKD, combining marks dropped, upper case, the punctuation
  ``, ; : . / \\ ' " ( ) - _`` made spaces;
* certificate: lower case, NFKD, combining marks dropped, anything outside
  ``[0-9a-z]`` made a space;
* repair: lower case, NFD, category ``Mn`` dropped, ``,`` and ``.`` made spaces;
* link: lower case, NFD, category ``Mn`` dropped, ``,`` made a space.

Every profile ends by collapsing whitespace runs to one space and trimming.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F, which Java's \s does not include.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens that CSV readers of the source exports turn into NULL
# (whole value, exact case).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Punctuation that the meter profile turns into spaces.
METER_PUNCTUATION = ",;:./\\'\"()-_"

# Street types that count as blank when building the meter address key.
BLANK_STREET_TYPES = ("0", "0.0", "nan", "None", "NONE", "NaN")

# Hangul syllables are numbered by leading letter, vowel and optional tail.
_HANGUL = (0xAC00, 0xD7A3)
_VOWELS, _TAILS = 21, 28
# Planes scanned for decompositions: the Basic Multilingual Plane, the
# supplementary planes 1 and 2, and plane 14 (tags, variation selectors).
_RANGES = ((0x80, 0xFFFF), (0x10000, 0x2FFFF), (0xE0000, 0xE0FFF))


def _combining(ch: str) -> bool:
    return unicodedata.combining(ch) != 0


def _nonspacing(ch: str) -> bool:
    return unicodedata.category(ch) == "Mn"


_DROP_RULES = {"combining": _combining, "Mn": _nonspacing}


@lru_cache(maxsize=None)
def fold_tables(form: str, drop: str) -> tuple[str, str, str, dict[str, str]]:
    """Build (translate source, translate target, deletions, multi-char map).

    ``form`` is ``NFKD`` or ``NFD``; ``drop`` names which marks are removed
    after decomposition (``combining`` or ``Mn``).
    """
    dropped = _DROP_RULES[drop]
    src, dst, deleted = [], [], []
    multi: dict[str, str] = {}
    points = (cp for lo, hi in _RANGES for cp in range(lo, hi + 1))
    for cp in points:
        if 0xD800 <= cp <= 0xDFFF or _HANGUL[0] <= cp <= _HANGUL[1]:
            continue
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize(form, ch) if not dropped(c))
        if folded == ch:
            continue
        if folded == "":
            deleted.append(ch)
        elif len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi[ch] = folded
    return "".join(src), "".join(dst), "".join(deleted), multi


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=None)
def _lookup_sql(form: str, drop: str) -> str:
    multi = fold_tables(form, drop)[3]
    keys = ", ".join(_sql_string(k) for k in multi)
    values = ", ".join(_sql_string(v) for v in multi.values())
    return f"map_from_arrays(array({keys}), array({values}))"


def _hangul_letters(ch: Column) -> Column:
    """The letters of a Hangul syllable; NULL for any other character."""

    def letter(first: int, count: int, number: Column) -> Column:
        letters = "".join(map(chr, range(first, first + count)))
        return F.substring(F.lit(letters), number.cast("int") + 1, F.lit(1))

    n = F.ascii(ch) - _HANGUL[0]
    tail = n % _TAILS
    return F.when(
        ch.between(*map(chr, _HANGUL)),
        F.concat(
            letter(0x1100, 19, F.floor(n / (_VOWELS * _TAILS))),
            letter(0x1161, _VOWELS, F.floor(n / _TAILS) % _VOWELS),
            F.when(tail > 0, letter(0x11A8, _TAILS - 1, tail - 1)).otherwise(""),
        ),
    )


def fold(col: Column, form: str = "NFKD", drop: str = "combining") -> Column:
    """Decompose ``col`` under ``form`` and drop marks, as a JVM expression."""
    src, dst, deleted, multi = fold_tables(form, drop)
    out = F.translate(col, src + deleted, dst)
    keys = list(multi)
    # One SQL literal: Catalyst folds it to a constant map.
    lookup = F.expr(_lookup_sql(form, drop))
    expanded = F.array_join(
        F.transform(
            F.split(out, ""),
            lambda ch: F.coalesce(F.try_element_at(lookup, ch), _hangul_letters(ch), ch),
        ),
        "",
    )
    # Deleting the expanding characters changes the length only of the rows
    # that contain one (a hash lookup per character, unlike a regex class).
    has_multi = F.length(F.translate(out, "".join(keys), "")) != F.length(out)
    has_hangul = out.rlike("[{}-{}]".format(*map(chr, _HANGUL)))
    return F.when(has_multi | has_hangul, expanded).otherwise(out)


def collapse_ws(col: Column) -> Column:
    """Collapse Unicode whitespace runs to one space and trim."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.trim(col, F.lit(WS_CHARS))


def null_missing_tokens(col: Column) -> Column:
    """NULL for a whole-value missing token, the text unchanged otherwise."""
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def meter_profile(col: Column) -> Column:
    """Meter-side address normalisation; NULL gives ''."""
    out = F.upper(fold(F.coalesce(col, F.lit("")), "NFKD", "combining"))
    punct = "[" + "".join("\\" + c for c in METER_PUNCTUATION) + "]"
    return collapse_ws(F.regexp_replace(out, punct, " "))


def certificate_profile(col: Column) -> Column:
    """Certificate-side address normalisation; NULL gives ''."""
    out = fold(F.lower(F.coalesce(col, F.lit(""))), "NFKD", "combining")
    return collapse_ws(F.regexp_replace(out, "[^0-9a-z]", " "))


def repair_profile(col: Column) -> Column:
    """Key used to look for a rebuilt address inside address-base labels."""
    out = fold(F.lower(col), "NFD", "Mn")
    return collapse_ws(F.regexp_replace(out, "[,.]", " "))


def link_profile(col: Column) -> Column:
    """Key on which meter and certificate labels are linked; NULL stays NULL."""
    out = fold(F.lower(col), "NFD", "Mn")
    return collapse_ws(F.regexp_replace(out, ",", " "))
