"""Key-based jobs against plain-Python renderings of their rules, on real tables.

DuckDB has no Unicode decomposition, so these jobs are checked against a
direct Python implementation (``unicodedata``) over the whole input tables.
"""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from wattgap.plans import linking

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
EMPTY = {"", "nan", "none", ".", ","}


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def ws(s):
    return " ".join(s.split())


def fold(s, form, marks):
    out = unicodedata.normalize(form, s)
    if marks == "combining":
        return "".join(c for c in out if not unicodedata.combining(c))
    return "".join(c for c in out if unicodedata.category(c) != "Mn")


def meter_profile(s):
    s = fold(s or "", "NFKD", "combining").upper()
    for c in ",;:./\\'\"()-_":
        s = s.replace(c, " ")
    return ws(s)


def certificate_profile(s):
    return ws(re.sub(r"[^0-9a-z]", " ", fold((s or "").lower(), "NFKD", "combining")))


def repair_key(s):
    return ws(fold(s.lower(), "NFD", "Mn").replace(",", " ").replace(".", " "))


def link_key(s):
    return None if s is None else ws(fold(s.lower(), "NFD", "Mn").replace(",", " "))


def plain_number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None


def half_even(s):
    v = plain_number(s)
    return None if v is None else int(round(v))


def ingest(row):
    return {k: (None if isinstance(v, str) and v in MISSING else v) for k, v in row.items()}


def meter_key(r):
    num = half_even(r["numero_de_voie"])
    t = r["type_de_voie"]
    t = "" if t is None or t in ("0", "0.0", "nan", "None", "NONE", "NaN") else t
    parts = ["" if num is None else str(num), t, r["libelle_de_voie"] or "", r["nom_commune"] or ""]
    return meter_profile(" ".join(parts))


def clean_meter(base):
    out = []
    for r in rows(base, "meter_readings"):
        r = ingest(r)
        r["adresse_clean"] = meter_key(r)
        total, n = r["consommation_annuelle_totale_de_l_adresse_mwh"], r["nombre_de_logements"]
        if total is not None and isinstance(total, float) and math.isnan(total):
            total = None
        r["mwh"] = total / n if (n is not None and n > 0 and total is not None) else None
        out.append(r)
    return out


def rebuilt(r):
    def part(v):
        if v is None:
            return None
        v = v.strip()
        return None if v.lower() in EMPTY else v

    street = part(r["adresse_brut"])
    code = part(r["code_postal_brut"])
    if code is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", code):
        whole = code.split(".")[0]
        code = whole.zfill(5) if len(whole) < 5 else whole
    town = part(r["nom_commune_brut"].split("(")[0]) if r["nom_commune_brut"] is not None else None
    return " ".join(p for p in (street, code, town) if p is not None)


def repair(base):
    labels = sorted(
        (g["geocoded_at"], g["adresse_clean"], g["adress_ban"])
        for g in rows(base, "geocodes")
        if g["adress_ban"] is not None
    )
    keyed = [(repair_key(lab), lab) for _, _, lab in labels]
    last = {}
    for key, lab in keyed:
        last[key] = lab
    first_keys = list(dict.fromkeys(k for k, _ in keyed))
    out = []
    for r in rows(base, "certificates"):
        lab = r["adresse_ban"]
        if lab is not None and lab.strip().lower() not in EMPTY:
            out.append((r["numero_dpe"], lab.strip()))
            continue
        text = rebuilt(r)
        needle = repair_key(text)
        num = (r["numero_voie_ban"] or "").strip()
        num = num[:-2] if num.endswith(".0") else num
        digits = "".join(c for c in num if c.isdigit())
        match = None
        if len(needle.split()) >= 3:
            for key in first_keys:
                lead = "".join(c for c in key.split()[0] if c.isdigit()) if key else ""
                if needle in key and (not digits or lead == digits):
                    match = last[key]
                    break
        out.append((r["numero_dpe"], match if match is not None else text))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def multiset(items):
    return Counter(tuple(x) if isinstance(x, (list, tuple)) else (x,) for x in items)


def test_meter_address_keys(spark, base):
    got = linking.meter_address_keys(spark, base).collect()
    exp = [(r["annee"], r["adresse"], r["code_commune"], meter_key(r)) for r in rows(base, "meter_readings")]
    assert multiset(map(tuple, got)) == multiset(exp)


def test_prepare_meter_keys_and_consumption(spark, base):
    got = linking.clean_meter(spark, base).select(
        "annee", "adresse", "numero_de_voie_num", "adresse_clean", "conso_par_logement_MWh"
    ).collect()
    exp = [
        (r["annee"], r["adresse"], half_even(r["numero_de_voie"]), r["adresse_clean"], r["mwh"])
        for r in clean_meter(base)
    ]

    def norm(t):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in t)

    assert multiset(norm(tuple(r)) for r in got) == multiset(norm(t) for t in exp)


def test_certificate_address_keys(spark, base):
    got = linking.certificate_address_keys(spark, base).collect()
    exp = []
    for r in rows(base, "certificates"):
        source = r["adresse_ban"] if r["adresse_ban"] is not None else r["adresse_brut"]
        exp.append((r["numero_dpe"], r["adresse_ban"], r["adresse_brut"], source, certificate_profile(source)))
    assert multiset(map(tuple, got)) == multiset(exp)


def test_link_keys(spark, base):
    got = linking.link_keys(spark, base).collect()
    exp = [
        (r["numero_dpe"], r["adresse_ban"],
         None if r["adresse_ban"] is None else repair_key(r["adresse_ban"]), link_key(r["adresse_ban"]))
        for r in rows(base, "certificates")
    ]
    assert multiset(map(tuple, got)) == multiset(exp)


def test_reconstruct_addresses(spark, base):
    got = linking.reconstruct_addresses(spark, base).collect()
    exp = [(r["numero_dpe"], rebuilt(r)) for r in rows(base, "certificates")]
    assert multiset(map(tuple, got)) == multiset(exp)


def test_distinct_addresses_and_change_rate(spark, base):
    meter = clean_meter(base)
    got = {r[0] for r in linking.distinct_addresses(spark, base).collect()}
    assert got == {r["adresse_clean"] for r in meter}
    rate = linking.address_change_rate(spark, base).first()
    changed = sum(meter_profile(r["adresse"]) != r["adresse_clean"] for r in meter)
    assert (rate.n_rows, rate.n_changed) == (len(meter), changed)


def test_enrich_and_coverage(spark, base):
    meter = defaultdict(list)
    for r in clean_meter(base):
        meter[r["adresse_clean"]].append(r)
    exp = []
    for g in rows(base, "geocodes"):
        for m in meter.get(g["adresse_clean"], [None]):
            exp.append((g["adresse_clean"], g["ban_id"], None if m is None else m["annee"]))
    got = linking.enrich_geocodes(spark, base).select("adresse_clean", "ban_id", "annee").collect()
    assert multiset(map(tuple, got)) == multiset(exp)
    cov = linking.join_coverage(spark, base).first()
    assert (cov.n_total, cov.n_matched) == (len(exp), sum(e[2] is not None for e in exp))


def test_first_per_address_and_shared_keys(spark, base):
    cert = rows(base, "certificates")
    groups = defaultdict(list)
    for r in cert:
        if r["adresse_ban"] is not None:
            groups[link_key(r["adresse_ban"])].append(r["numero_dpe"])
    exp = {k: (min(v), len(v)) for k, v in groups.items()}
    got = {r.key_link: (r.numero_dpe, r.n_rows) for r in linking.first_per_address(spark, base).collect()}
    assert got == exp
    geo = {link_key(g["adress_ban"]) for g in rows(base, "geocodes") if g["adress_ban"] is not None}
    shared = sorted(geo & set(groups))
    assert [r.adresse for r in linking.shared_keys(spark, base).collect()] == shared
    kept = linking.restrict_to_shared(spark, base).select("numero_dpe").collect()
    exp_kept = [r["numero_dpe"] for r in cert if r["adresse_ban"] is not None and link_key(r["adresse_ban"]) in set(shared)]
    assert multiset(r[0] for r in kept) == multiset(exp_kept)


def test_repair_certificate_addresses(spark, base):
    got = linking.repair_certificate_addresses(spark, base).collect()
    assert multiset(map(tuple, got)) == multiset(repair(base))


def test_overlap_diff(spark, base):
    geo = {link_key(g["adress_ban"]) for g in rows(base, "geocodes") if g["adress_ban"] is not None}
    before = geo & {link_key(r["adresse_ban"]) for r in rows(base, "certificates") if r["adresse_ban"] is not None}
    after = geo & {link_key(lab) for _, lab in repair(base) if lab is not None}
    exp = sorted([(k, "gained") for k in after - before] + [(k, "lost") for k in before - after])
    assert sorted(map(tuple, linking.overlap_diff(spark, base).collect())) == exp


def greedy(meter_years, cert_years):
    free = sorted(cert_years)
    out = []
    for y in sorted(meter_years):
        if not free:
            break
        best = min(free, key=lambda x: (abs(x - y), x))
        free.remove(best)
        out.append((y, best))
    return out


def test_pair_years_and_expand(spark, base):
    meter = defaultdict(list)
    for r in clean_meter(base):
        meter[r["adresse_clean"]].append(r)
    m_rows = []
    for g in rows(base, "geocodes"):
        for m in meter.get(g["adresse_clean"], []):
            m_rows.append((g["adress_ban"], m["annee"]))
    c_rows = []
    for r in rows(base, "certificates"):
        d = (r["date_derniere_modification_dpe"] or "").strip()
        year = None
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
            import datetime

            try:
                year = datetime.date.fromisoformat(d).year
            except ValueError:
                year = None
        c_rows.append((r["adresse_ban"], year))
    my, cy = defaultdict(set), defaultdict(set)
    for lab, y in m_rows:
        if lab is not None and y is not None:
            my[lab].add(y)
    for lab, y in c_rows:
        if lab is not None and y is not None:
            cy[lab].add(y)
    exp = [(lab, a, b) for lab in my if lab in cy for a, b in greedy(my[lab], cy[lab])]
    got = linking.pair_years(spark, base).collect()
    assert multiset(map(tuple, got)) == multiset(exp)
    m_count, c_count = Counter(m_rows), Counter(c_rows)
    n_expanded = sum(m_count[(lab, a)] * c_count[(lab, b)] for lab, a, b in exp)
    assert linking.expand_pairs(spark, base).count() == n_expanded


def test_intersect_linkable_addresses(spark, base):
    geo = Counter(link_key(g["adress_ban"]) for g in rows(base, "geocodes") if g["adress_ban"] is not None)
    cert = Counter(link_key(lab) for _, lab in repair(base) if lab is not None)
    exp = sorted((k, geo[k], cert[k]) for k in set(geo) & set(cert))
    got = [tuple(r) for r in linking.intersect_linkable_addresses(spark, base).collect()]
    assert got == exp
