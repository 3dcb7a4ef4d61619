"""Taking in downloads, compared with plain Python on the given tables and on small odd rows."""

import csv
import datetime
import io
import json
import os

import pytest

from wattgap import schemas
from wattgap.functions.text import MISSING_TOKENS
from wattgap.operators import linkage

HEADER = schemas.METER.fieldNames()
DIRS = ["sf0.001", "odd"]


def plain(value, kind):
    """A field as text turned into a value of its declared type."""
    if value is None or value in MISSING_TOKENS:
        return None
    if kind == "string":
        return value
    try:
        number = float(value)
    except ValueError:
        return None
    return round(number) if kind == "int" else number


def typed(record, schema):
    return tuple(plain(record.get(f.name), f.dataType.simpleString()) for f in schema.fields)


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def parsed_files(files):
    for file in files:
        lines = [r for r in csv.reader(io.StringIO(file.content.lstrip("﻿"), newline=""), delimiter=";") if r]
        for fields in lines[1:]:
            if len(fields) <= len(lines[0]):
                yield typed(dict(zip(lines[0], fields)), schemas.METER)


def parsed_pages(pages):
    for page in pages:
        try:
            records = json.loads(page.body)["results"] if page.http_status == 200 else []
        except (TypeError, ValueError, KeyError):
            continue
        for record in records:
            if record.get("numero_dpe"):
                texts = {k: v if v is None or isinstance(v, str) else str(v) for k, v in record.items()}
                yield typed(texts, schemas.CERTIFICATES)


def test_a_new_label_repairs_old_certificates(spark):
    geocode = lambda day, key, label: (key, label, None, None, None, None, datetime.datetime(2024, 1, day))
    old = spark.createDataFrame([geocode(1, "A", "3 rue des Lilas 06600 Antibes")], schemas.GEOCODES)
    new = spark.createDataFrame([geocode(2, "B", "12 bis Allée du Port 06600 Antibes")], schemas.GEOCODES)
    names = ["numero_dpe", "adresse_ban", "adresse_brut", "code_postal_brut", "nom_commune_brut"]
    rows = [
        ("a", None, "12 bis allee du port", "06600", "Antibes (06)"), ("b", ".", "3 rue des lilas", "06600", "Antibes"),
        ("c", "12 bis Allée du Port", "12 bis allee du port", "06600", "Antibes"), ("d", None, None, None, None),
    ]
    full = [tuple(dict(zip(names, row)).get(n) for n in schemas.CERTIFICATES.fieldNames()) for row in rows]
    cert = spark.createDataFrame(full, schemas.CERTIFICATES)
    assert [r.numero_dpe for r in linkage.repaired_by(cert, new).collect()] == ["a"]
    labels = {r.numero_dpe: r.adresse_ban_repaired for r in linkage.repair_addresses(cert, old.union(new)).collect()}
    assert labels == {"a": "12 bis Allée du Port 06600 Antibes", "b": "3 rue des Lilas 06600 Antibes", "c": "12 bis Allée du Port", "d": ""}
