"""Every column of the linked table, compared with a link in plain Python."""

import os
from collections import defaultdict

import pytest

from wattgap import schemas
from wattgap.functions.text import link_profile
from wattgap.operators import linkage, prepare
from wattgap.plans import linking

# Where columns of the linked table come from, if their names differ.
METER = {
    "nombre_logements": "nombre_de_logements", "conso_annuelle_mwh": "consommation_annuelle_totale_de_l_adresse_mwh",
    "conso_logement_mwh": "conso_par_logement_MWh", "conso_logement_kwh": "conso_par_logement_kWh", "annee_enedis": "annee",
}
GEOCODE = {"address_ban": "adress_ban", "latitude": "ban_lat", "longitude": "ban_lon", "ban_id": "ban_id"}
CERTIFICATE = {
    "code_insee": "code_insee_ban", "surface_habitable": "surface_habitable_logement", "conso_5_usages_m2_ep": "conso_5_usages_par_m2_ep",
    "conso_5_usages_m2_ef": "conso_5_usages_par_m2_ef", "date_modif_dpe": "date_derniere_modification_dpe", "annee_dpe_matched": "annee_dpe",
    "ademe_qualite_isolation_enveloppe": "qualite_isolation_enveloppe", "ademe_type_installation_chauffage": "type_installation_chauffage",
}


def paired(meter_years, certificate_years):
    free, pairs = sorted(certificate_years), []
    for year in sorted(meter_years):
        if free:
            nearest = min(free, key=lambda other: (abs(other - year), other))
            free.remove(nearest)
            pairs.append((year, nearest))
    return pairs


def linked_row(geocode, reading, certificate):
    row = []
    for name in schemas.LINKED.fieldNames():
        if name in GEOCODE:
            row.append(geocode[GEOCODE[name]])
        elif METER.get(name, name) in reading:
            row.append(reading[METER.get(name, name)])
        else:
            row.append(certificate[CERTIFICATE.get(name, name)])
    return tuple(row)


def dicts(df):
    return [r.asDict() for r in df.collect()]


def expected_rows(geocodes, readings, certificates):
    """All readings and certificates of the paired years of each label."""
    by_address, by_label, years, rows = defaultdict(list), defaultdict(list), defaultdict(set), []
    for reading in readings:
        by_address[reading["adresse_clean"]].append(reading)
    for certificate in certificates:
        by_label[certificate["adresse_ban"]].append(certificate)
    for geocode in geocodes:
        years[geocode["adress_ban"]] |= {r["annee"] for r in by_address[geocode["adresse_clean"]]}
    for geocode in geocodes:
        found = by_label[geocode["adress_ban"]] if geocode["adress_ban"] is not None else []
        for year, other in paired(years[geocode["adress_ban"]], {c["annee_dpe"] for c in found} - {None}):
            rows += [
                linked_row(geocode, reading, c)
                for reading in by_address[geocode["adresse_clean"]] if reading["annee"] == year
                for c in found if c["annee_dpe"] == other
            ]
    return sorted(map(repr, rows))


def first_of_each_key(rows, order):
    """The first row of every link key; equal ones go by their other columns, null first."""
    best, whole = {}, lambda row: [(row[c] is not None, row[c]) for c in [*order, *(c for c in row if c not in order)]]
    for row in rows:
        key = row.pop("key")
        if key is not None and (key not in best or whole(row) < whole(best[key])):
            best[key] = row
    return best


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_linked_table(spark, data_root, name):
    base = os.path.join(data_root, name)
    geocodes, raw = linking.stored_geocodes(spark, base), linking.raw_certificates(spark, base)
    repaired = linkage.repair_addresses(raw, geocodes)
    repaired = repaired.withColumn("adresse_ban", repaired.adresse_ban_repaired).drop("adresse_ban_repaired")
    keyed = lambda df, label: dicts(df.withColumn("key", link_profile(df[label])))
    places = first_of_each_key(keyed(geocodes, "adress_ban"), ["geocoded_at", "adresse_clean"])
    firsts = first_of_each_key(keyed(repaired, "adresse_ban"), ["numero_dpe"])
    dated = dicts(prepare.parse_certificate_dates(spark.createDataFrame([tuple(r.values()) for k, r in firsts.items() if k in places], repaired.schema)))
    expected = expected_rows([g for k, g in places.items() if k in firsts], dicts(linking.clean_meter(spark, base)), dated)
    assert expected and sorted(repr(tuple(r)) for r in linking.link_records(spark, base).collect()) == expected


def test_expanded_pairs_take_the_linked_names(spark, small_dir):
    expected = expected_rows(
        dicts(linking.stored_geocodes(spark, small_dir)), dicts(linking.clean_meter(spark, small_dir)), dicts(linking.dated_certificates(spark, small_dir))
    )
    assert expected and sorted(repr(tuple(r)) for r in linking.conform_matched(spark, small_dir).collect()) == expected
