"""Address profiles against a direct Python rendering of the same rules."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from wattgap.functions import text

SAMPLES = [
    None,
    "",
    "12, Av. de l'Église",
    "Sacré-Cœur",
    "  rue   de la  Paix  ",
    "Straße",
    "ﬁlature ½ m²",
    "quai\x1cdes\x1fbrumes",
    "ALLÉE DES ÉRABLES",
    "Saint-Étienne (42)",
    "école",
    "rue d’Alsace",
    "Ⅻ arrondissement ㎡",
    "tab\there\nnewline",
    "Ǆemal Ĳssel",
    "𝐑𝐮𝐞 𝟏𝟐 🄁 丽",
]


def py_fold(s, form, drop):
    out = unicodedata.normalize(form, s)
    if drop == "combining":
        return "".join(c for c in out if not unicodedata.combining(c))
    return "".join(c for c in out if unicodedata.category(c) != "Mn")


def py_ws(s):
    return " ".join(s.split())


def py_meter(s):
    s = py_fold(s or "", "NFKD", "combining").upper()
    for c in ",;:./\\'\"()-_":
        s = s.replace(c, " ")
    return py_ws(s)


def py_certificate(s):
    s = py_fold((s or "").lower(), "NFKD", "combining")
    return py_ws(re.sub(r"[^0-9a-z]", " ", s))


def py_repair(s):
    if s is None:
        return None
    s = py_fold(s.lower(), "NFD", "Mn").replace(",", " ").replace(".", " ")
    return py_ws(s)


def py_link(s):
    if s is None:
        return None
    return py_ws(py_fold(s.lower(), "NFD", "Mn").replace(",", " "))


@pytest.mark.parametrize(
    "spark_fn,py_fn",
    [
        (text.meter_profile, py_meter),
        (text.certificate_profile, py_certificate),
        (text.repair_profile, py_repair),
        (text.link_profile, py_link),
    ],
)
def test_profiles_match_python(spark, spark_fn, py_fn):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")
    got = {r["i"]: r["k"] for r in df.select("i", spark_fn(F.col("s")).alias("k")).collect()}
    for i, s in enumerate(SAMPLES):
        assert got[i] == py_fn(s), (s, got[i], py_fn(s))


def test_documented_examples(spark):
    df = spark.createDataFrame([("Sacré-Cœur",), ("12, Av. de l'Église",)], "s string")
    cert = [r[0] for r in df.select(text.certificate_profile(F.col("s"))).collect()]
    assert cert == ["sacre c ur", "12 av de l eglise"]
    keys = df.select(text.repair_profile(F.col("s")), text.link_profile(F.col("s"))).collect()
    assert tuple(keys[1]) == ("12 av de l'eglise", "12 av. de l'eglise")


def test_meter_profile_is_idempotent_and_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("Allée des Érables",), ("ALLEE DES ERABLES",)], "s string")
    once = df.select(text.meter_profile(F.col("s")).alias("k"))
    twice = once.select(text.meter_profile(F.col("k")).alias("k"))
    assert [r.k for r in once.collect()] == [r.k for r in twice.collect()] == ["ALLEE DES ERABLES"] * 2


def test_missing_tokens_become_null(spark):
    df = spark.createDataFrame([("NA",), ("na",), ("06600",), ("null",), (" ",)], "s string")
    got = [r[0] for r in df.select(text.null_missing_tokens(F.col("s"))).collect()]
    assert got == [None, "na", "06600", None, " "]


def test_every_hangul_syllable_is_decomposed(spark):
    syllables = [(chr(c) + " é",) for c in range(0xAC00, 0xD7A4)]
    df = spark.createDataFrame(syllables, "t string")
    for form, drop in (("NFKD", "combining"), ("NFD", "Mn")):
        got = df.select("t", text.fold(F.col("t"), form, drop).alias("folded")).collect()
        assert all(r.folded == unicodedata.normalize(form, r.t[0]) + " e" for r in got)
