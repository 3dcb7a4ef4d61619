"""Declared schemas of the raw inputs and of the linked table.

Data columns keep their source names so real exports load unchanged.
Nothing is inferred: codes with leading zeros stay text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


COMMUNES = _struct(
    "code_commune string, nom_commune string, code_postal string, "
    "code_departement string, code_region string"
)

GAZETTEER = _struct(
    "ban_id string, label string, numero string, nom_voie string, code_postal string, "
    "code_commune string, nom_commune string, lat double, lon double"
)

METER = _struct(
    "annee int, numero_de_voie string, type_de_voie string, libelle_de_voie string, "
    "code_commune string, nom_commune string, adresse string, code_departement string, "
    "code_region string, nombre_de_logements int, "
    "consommation_annuelle_totale_de_l_adresse_mwh double"
)
METER_REQUIRED = (
    "annee",
    "adresse",
    "nombre_de_logements",
    "consommation_annuelle_totale_de_l_adresse_mwh",
)

GEOCODES = _struct(
    "adresse_clean string, adress_ban string, ban_lat double, ban_lon double, "
    "ban_score double, ban_id string, geocoded_at timestamp"
)

_FEATURE = StructType(
    [
        StructField(
            "properties",
            StructType(
                [
                    StructField("label", StringType()),
                    StructField("score", DoubleType()),
                    StructField("id", StringType()),
                ]
            ),
        ),
        StructField(
            "geometry",
            StructType([StructField("coordinates", ArrayType(DoubleType()))]),
        ),
    ]
)

GEOCODE_RESPONSES = StructType(
    [
        StructField("query", StringType()),
        StructField("http_status", IntegerType()),
        StructField("features", ArrayType(_FEATURE)),
        StructField("received_at", TimestampType()),
    ]
)

CERTIFICATES = _struct(
    "numero_dpe string, adresse_ban string, adresse_brut string, numero_voie_ban string, "
    "nom_rue_ban string, nom_commune_ban string, code_postal_ban string, code_insee_ban string, "
    "code_postal_brut string, nom_commune_brut string, etiquette_dpe string, "
    "etiquette_ges string, type_batiment string, periode_construction string, "
    "annee_construction int, surface_habitable_logement double, conso_5_usages_ep double, "
    "conso_5_usages_par_m2_ep double, conso_5_usages_ef double, conso_5_usages_par_m2_ef double, "
    "date_etablissement_dpe string, date_fin_validite_dpe string, date_reception_dpe string, "
    "date_visite_diagnostiqueur string, date_derniere_modification_dpe string, "
    "qualite_isolation_enveloppe string, qualite_isolation_murs string, "
    "qualite_isolation_menuiseries string, qualite_isolation_plancher_bas string, "
    "type_installation_chauffage string, type_installation_ecs string, "
    "conso_chauffage_ef double, conso_ecs_ef double, conso_refroidissement_ef double, "
    "conso_eclairage_ef double, conso_auxiliaires_ef double"
)
CERTIFICATE_REQUIRED = ("numero_dpe",)
CERTIFICATE_DATES = (
    "date_etablissement_dpe",
    "date_fin_validite_dpe",
    "date_reception_dpe",
    "date_visite_diagnostiqueur",
    "date_derniere_modification_dpe",
)

LINKED = _struct(
    "address_ban string, ban_id string, numero_de_voie string, type_de_voie string, "
    "libelle_de_voie string, code_commune string, nom_commune string, code_departement string, "
    "code_region string, latitude double, longitude double, nombre_logements int, "
    "numero_de_voie_num int, conso_annuelle_mwh double, conso_logement_mwh double, "
    "conso_logement_kwh double, numero_dpe string, code_insee string, etiquette_dpe string, "
    "etiquette_ges string, type_batiment string, periode_construction string, "
    "annee_construction int, surface_habitable double, conso_5_usages_ep double, "
    "conso_5_usages_m2_ep double, conso_5_usages_ef double, conso_5_usages_m2_ef double, "
    "annee_dpe int, date_etablissement_dpe date, date_modif_dpe date, "
    "ademe_qualite_isolation_enveloppe string, ademe_type_installation_chauffage string, "
    "annee_enedis int, annee_dpe_matched int, conso_chauffage_ef double, conso_ecs_ef double, "
    "conso_refroidissement_ef double, conso_eclairage_ef double, conso_auxiliaires_ef double"
)

END_USES = (
    "conso_chauffage_ef",
    "conso_ecs_ef",
    "conso_refroidissement_ef",
    "conso_eclairage_ef",
    "conso_auxiliaires_ef",
)

DWELLINGS = _struct(
    "dwelling_id bigint, conso_dpe_kwh double, surface_habitable double, "
    "annee_construction int, etiquette_dpe string, type_batiment string, "
    "code_region string, periode_construction string"
)

TABLES = {
    "communes": COMMUNES,
    "gazetteer": GAZETTEER,
    "meter_readings": METER,
    "geocodes": GEOCODES,
    "geocode_responses": GEOCODE_RESPONSES,
    "certificates": CERTIFICATES,
    "linked_dwellings": LINKED,
    "dwellings_to_score": DWELLINGS,
}
