"""Linking steps against their rules and against brute-force versions."""

import unicodedata

from wattgap.operators import linkage


def pairs_of(spark, meter_years, cert_years):
    meter = spark.createDataFrame([("x", y) for y in meter_years], "adress_ban string, annee int")
    cert = spark.createDataFrame([("x", y) for y in cert_years], "adresse_ban string, annee_dpe int")
    rows = linkage.pair_years(meter, cert).collect()
    return sorted((r.annee_enedis, r.annee_dpe) for r in rows)


def test_pair_years_examples(spark):
    assert pairs_of(spark, [2018, 2019, 2022], [2022]) == [(2018, 2022)]
    assert pairs_of(spark, [2021], [2020, 2022]) == [(2021, 2020)]
    assert pairs_of(spark, [2021, 2022], [2018, 2021]) == [(2021, 2021), (2022, 2018)]
    assert pairs_of(spark, [2019, 2019, 2020], [2019, 2019]) == [(2019, 2019)]


def greedy(meter_years, cert_years):
    free = sorted(set(cert_years))
    out = []
    for y in sorted(set(meter_years)):
        if not free:
            break
        best = min(free, key=lambda x: (abs(x - y), x))
        free.remove(best)
        out.append((y, best))
    return out


def test_pair_years_matches_greedy_walk(spark):
    cases = [
        ([2018, 2020, 2024], [2021, 2022, 2025]),
        ([2020], []),
        ([2019, 2023], [2021]),
        ([2018, 2019, 2020, 2021], [2019, 2020]),
    ]
    for m, c in cases:
        assert pairs_of(spark, m, c) == greedy(m, c)


def test_null_labels_never_pair(spark):
    meter = spark.createDataFrame([(None, 2020)], "adress_ban string, annee int")
    cert = spark.createDataFrame([(None, 2020)], "adresse_ban string, annee_dpe int")
    assert linkage.pair_years(meter, cert).count() == 0


def repair_key(s):
    s = unicodedata.normalize("NFD", s.lower())
    s = "".join(c for c in s if unicodedata.category(c) != "Mn").replace(",", " ").replace(".", " ")
    return " ".join(s.split())


def brute_force_repair(cert_rows, labels):
    """Direct rendering of the repair rules over Python lists."""
    ordered = sorted(labels)  # (geocoded_at, adresse_clean, adress_ban)
    out = {}
    for numero, label, brut, cp, town, num in cert_rows:
        empty = label is None or label.strip().lower() in ("", "nan", "none", ".", ",")
        if not empty:
            out[numero] = label.strip()
            continue
        parts = []
        for part in (brut, cp, (town or "").split("(")[0] if town is not None else None):
            if part is None:
                continue
            p = part.strip()
            if p.lower() in ("", "nan", "none", ".", ","):
                continue
            parts.append(p)
        if cp is not None and cp.strip() in parts:
            c = cp.strip()
            if c.replace(".", "", 1).isdigit():
                whole = c.split(".")[0]
                parts[parts.index(c)] = whole.zfill(5) if len(whole) < 5 else whole
        rebuilt = " ".join(parts)
        needle = repair_key(rebuilt)
        digits = "".join(ch for ch in (num or "").strip().removesuffix(".0") if ch.isdigit())
        match = None
        if len(needle.split()) >= 3:
            for _, _, lab in ordered:
                key = repair_key(lab)
                if needle in key and (not digits or "".join(c for c in key.split()[0] if c.isdigit()) == digits):
                    match = [l for _, _, l in ordered if repair_key(l) == key][-1]
                    break
        out[numero] = match if match is not None else rebuilt
    return out


def test_repair_matches_brute_force(spark):
    # Made-up addresses for the test.
    labels = [
        ("2024-01-01", "a", "12 Rue des Lilas 06600 Antibes"),
        ("2024-01-02", "b", "112 Rue des Lilas 06600 Antibes"),
        ("2024-01-03", "c", "12 rue des lilas 06600 antibes"),
        ("2024-01-04", "d", "5 Allée de l'Église 75001 Paris"),
        ("2024-01-05", "e", "7 Rue de la Paix 75002 Paris"),
        ("2024-01-06", "f", "17 Rue de la Paix 75002 Paris"),
    ]
    cert_rows = [
        ("c1", None, "12 rue des lilas", "6600.0", "Antibes (06)", "12"),
        ("c2", " ", "rue des lilas", "06600", "Antibes", None),
        ("c3", "nan", "5, allée de l'église", "75001", "Paris", "5.0"),
        ("c4", "7 Rue de la Paix 75002 Paris", "x", None, None, None),
        ("c5", ".", "7 rue de la paix", "75002", "Paris", "17"),
        ("c6", None, "rue", None, None, None),
        ("c7", None, None, None, None, None),
        ("c8", ",", "de la paix", "75002", "Paris", None),
    ]
    cert = spark.createDataFrame(
        cert_rows,
        "numero_dpe string, adresse_ban string, adresse_brut string, code_postal_brut string, "
        "nom_commune_brut string, numero_voie_ban string",
    )
    geo = spark.createDataFrame(labels, "geocoded_at string, adresse_clean string, adress_ban string")
    got = {r.numero_dpe: r.adresse_ban_repaired for r in linkage.repair_addresses(cert, geo).collect()}
    assert got == brute_force_repair(cert_rows, labels)


def jaccard(a, b):
    a, b = set(a.split()), set(b.split())
    return len(a & b) / len(a | b)


def town(spark, streets):
    """A made-up town: every street has the same three house numbers."""
    names = [f"{kind} {words}N{i}" for i in range(streets) for kind, words in [(("Rue", "Allee")[i % 2], ("", "des ", "de la ")[i % 3])]]
    rows = [(f"{i * 37 % 101:03}-{n}", "", str(n), name, "Grand Val", 1.0, 2.0) for i, name in enumerate(names) for n in (1, 2, 3)]
    return spark.createDataFrame(
        rows, "ban_id string, label string, numero string, nom_voie string, nom_commune string, lat double, lon double"
    )


def test_first_per_key_keeps_smallest_and_counts(spark):
    df = spark.createDataFrame(
        [("D2", "1 Rue A"), ("D1", "1 rue a"), ("D3", "2 Rue B"), ("D3", "2 Rue B"), ("D4", None)],
        "numero_dpe string, adresse_ban string",
    )
    rows = linkage.first_per_key(df, "adresse_ban", ["numero_dpe"]).collect()
    got = {r.key_link: (r.numero_dpe, r.n_rows) for r in rows}
    assert got == {"1 rue a": ("D1", 2), "2 rue b": ("D3", 2)}


def test_expand_pairs_multiplies_rows(spark):
    meter = spark.createDataFrame([("x", 2020, i) for i in range(2)], "adress_ban string, annee int, m int")
    cert = spark.createDataFrame([("x", 2021, i) for i in range(3)], "adresse_ban string, annee_dpe int, c int")
    pairs = linkage.pair_years(meter, cert)
    assert linkage.expand_pairs(pairs, meter, cert).count() == 6


def test_link_records_invariants(spark, small_dir):
    from pyspark.sql import functions as F

    from wattgap import schemas
    from wattgap.plans import linking

    out = linking.link_records(spark, small_dir)
    assert out.schema == schemas.LINKED
    assert out.where(F.col("address_ban").isNull() | F.col("numero_dpe").isNull()).count() == 0
    per_address = out.groupBy("address_ban").agg(
        F.count_distinct("numero_dpe").alias("certs"),
        F.count_distinct("annee_enedis").alias("meter_years"),
        F.count_distinct("annee_dpe_matched").alias("cert_years"),
    )
    assert per_address.where("certs != 1 OR meter_years != cert_years").count() == 0


def test_facet_selections_cascade(spark):
    from wattgap.operators.features import facet_values

    # Made-up analysed rows for the test.
    df = spark.createDataFrame(
        [
            ("a1", 2022, "11", "maison", "avant 1948", "D"),
            ("a2", 2023, "11", "appartement", "1948-1974", "C"),
            ("a3", 2023, "24", "maison", "1948-1974", "x"),
            ("a4", None, None, "maison", "avant 1948", "B"),
        ],
        "address_ban string, annee_dpe_matched int, code_region string, type_batiment string, "
        "periode_construction string, etiquette_dpe string",
    )
    got = {(r.facet, r.value) for r in facet_values(df, regions=["11"], types=["maison"]).collect()}
    assert {v for f, v in got if f == "type"} == {"maison", "appartement"}
    assert {v for f, v in got if f == "period"} == {"avant 1948"}
    assert {v for f, v in got if f == "class"} == {"D"}
    assert {v for f, v in got if f == "year"} == {"2022", "2023"}


def test_sample_rows_equals_plain_top_n(spark):
    from pyspark.sql import functions as F

    from wattgap.operators.features import hash_order, sample_rows

    df = spark.range(5000).select((F.col("id") % 1700).cast("string").alias("k"))  # repeated keys
    for n in (1, 10, 1699, 1700, 6000):
        got = sorted(r.k for r in sample_rows(df, n, 42, ["k"]).collect())
        plain = sorted(r.k for r in df.orderBy(*hash_order(42, ["k"])).limit(n).collect())
        assert got == plain and len(got) == min(n, 5000)
    repartitioned = sorted(r.k for r in sample_rows(df.repartition(7), 10, 42, ["k"]).collect())
    assert repartitioned == sorted(r.k for r in sample_rows(df, 10, 42, ["k"]).collect())
