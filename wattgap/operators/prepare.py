"""Cleaning of meter rows and certificates: projections, coercion, keys.

Every operator is a narrow transformation (no shuffle): it maps rows to rows
or filters them, so it pipelines into the scan inside one code-generated
stage and its filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.functions.dates import strict_date
from wattgap.functions.labels import class_rank
from wattgap.functions.numbers import half_even_int, nan_to_null, plain_number
from wattgap.functions.text import (
    BLANK_STREET_TYPES,
    certificate_profile,
    link_profile,
    meter_profile,
    repair_profile,
    strip_ws,
)
from wattgap.sources.tables import ingest_certificates, ingest_meter_export, require_columns

# Text that counts as an empty address part once trimmed and lower-cased.
EMPTY_PART_TOKENS = ("", "nan", "none", ".", ",")


def select_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Required columns, then whichever optional columns exist, in that order."""
    require_columns(df.columns, required)
    present = set(df.columns)
    return df.select(*required, *[c for c in optional if c in present])


def coerce_numeric(cert: DataFrame) -> DataFrame:
    """House number and postcode text of certificates as numbers."""
    return cert.select(
        "numero_dpe",
        "numero_voie_ban",
        half_even_int(F.col("numero_voie_ban")).alias("numero_voie_num"),
        "code_postal_brut",
        plain_number(F.col("code_postal_brut")).alias("code_postal_num"),
    )


def per_dwelling_column(total: Column, dwellings: Column) -> Column:
    """Address total divided by its dwellings; NULL without a usable count."""
    return F.when(dwellings > 0, nan_to_null(total) / dwellings)


def per_dwelling_consumption(meter: DataFrame) -> DataFrame:
    """Consumption per dwelling in MWh and kWh, added to every meter row."""
    mwh = per_dwelling_column(
        F.col("consommation_annuelle_totale_de_l_adresse_mwh"), F.col("nombre_de_logements")
    )
    return meter.withColumn("conso_par_logement_MWh", mwh).withColumn(
        "conso_par_logement_kWh", F.col("conso_par_logement_MWh") * 1000.0
    )


def plausible_certificates(cert: DataFrame) -> DataFrame:
    """House or flat, 9..500 m2, 50..800 kWh/m2 primary energy, class present."""
    # NaN sorts above every number in Spark, so a range test rejects it and
    # stays a plain comparison that the Parquet scan can use.
    return cert.where(
        F.col("type_batiment").isin("maison", "appartement")
        & F.col("surface_habitable_logement").between(9.0, 500.0)
        & F.col("conso_5_usages_par_m2_ep").between(50.0, 800.0)
        & F.col("etiquette_dpe").isNotNull()
    )


def theoretical_consumption(cert: DataFrame) -> DataFrame:
    """The certificate's final-energy estimate, per dwelling and per m2."""
    return cert.withColumn(
        "conso_theorique_logement_kwh_an", nan_to_null(F.col("conso_5_usages_ef"))
    ).withColumn("conso_theorique_kwh_m2_an", nan_to_null(F.col("conso_5_usages_par_m2_ef")))


def parse_certificate_dates(cert: DataFrame) -> DataFrame:
    """The five date columns as dates and the certificate year.

    The certificate year is the year of the last modification date.
    """
    out = cert.withColumns({c: strict_date(F.col(c)) for c in schemas.CERTIFICATE_DATES})
    return out.withColumn("annee_dpe", F.year("date_derniere_modification_dpe"))


def rank_labels(cert: DataFrame) -> DataFrame:
    """Energy and greenhouse class ranks, A=1 .. G=7."""
    return cert.withColumn("etiquette_dpe_num", class_rank(F.col("etiquette_dpe"))).withColumn(
        "etiquette_ges_num", class_rank(F.col("etiquette_ges"))
    )


def meter_key_column() -> Column:
    """The meter address key from house number, street type, street, town."""
    street_type = F.when(
        F.col("type_de_voie").isNull() | F.col("type_de_voie").isin(*BLANK_STREET_TYPES),
        F.lit(""),
    ).otherwise(F.col("type_de_voie"))
    parts = F.concat_ws(
        " ",
        F.coalesce(half_even_int(F.col("numero_de_voie")).cast("string"), F.lit("")),
        street_type,
        F.coalesce(F.col("libelle_de_voie"), F.lit("")),
        F.coalesce(F.col("nom_commune"), F.lit("")),
    )
    return meter_profile(parts)


def meter_address_keys(meter: DataFrame) -> DataFrame:
    """Add ``numero_de_voie_num`` and the meter-profile ``adresse_clean``."""
    return meter.withColumn(
        "numero_de_voie_num", half_even_int(F.col("numero_de_voie"))
    ).withColumn("adresse_clean", meter_key_column())


def certificate_address_keys(cert: DataFrame) -> DataFrame:
    """``adresse_source`` (label, else raw text) and its certificate key."""
    source = F.coalesce(F.col("adresse_ban"), F.col("adresse_brut"))
    return cert.withColumn("adresse_source", source).withColumn(
        "adresse_clean", certificate_profile(F.col("adresse_source"))
    )


def _part(col: Column) -> Column:
    text = strip_ws(col)
    return F.when(text.isNull() | F.lower(text).isin(*EMPTY_PART_TOKENS), F.lit(None)).otherwise(
        text
    )


def reconstructed_address_column() -> Column:
    """Raw street text, postcode and town joined, skipping empty parts."""
    street = _part(F.col("adresse_brut"))
    code = _part(F.col("code_postal_brut"))
    whole = F.substring_index(code, ".", 1)
    padded = F.when(F.length(whole) < 5, F.lpad(whole, 5, "0")).otherwise(whole)
    code = F.when(code.rlike(r"^[0-9]+(\.[0-9]+)?$"), padded).otherwise(code)
    town = _part(F.substring_index(F.col("nom_commune_brut"), "(", 1))
    return F.concat_ws(" ", street, code, town)


def reconstruct_addresses(cert: DataFrame) -> DataFrame:
    """Add ``adresse_reconstruite``: the address rebuilt from raw parts."""
    return cert.withColumn("adresse_reconstruite", reconstructed_address_column())


def link_keys(cert: DataFrame, col: str = "adresse_ban") -> DataFrame:
    """Repair-profile and link-profile keys of an address-base label."""
    return cert.withColumn("key_repair", repair_profile(F.col(col))).withColumn(
        "key_link", link_profile(F.col(col))
    )


def prepare_meter(raw: DataFrame) -> DataFrame:
    """Typed meter rows with per-dwelling consumption and the address key."""
    meter = ingest_meter_export(raw)
    return meter_address_keys(per_dwelling_consumption(meter))


def prepare_certificates(raw: DataFrame) -> DataFrame:
    """Plausible certificates with dates, year, key, estimate and class ranks."""
    # The filter runs on the stored columns first, where the Parquet scan
    # receives it, and again after ingest, where a class that was a
    # missing-value token has become NULL.
    cert = plausible_certificates(ingest_certificates(plausible_certificates(raw)))
    cert = parse_certificate_dates(cert)
    cert = certificate_address_keys(cert)
    return rank_labels(theoretical_consumption(cert))
