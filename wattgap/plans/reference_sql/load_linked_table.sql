SELECT
  address_ban,
  ban_id,
  numero_de_voie,
  type_de_voie,
  libelle_de_voie,
  code_commune,
  nom_commune,
  code_departement,
  code_region,
  CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
  CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
  nombre_logements,
  numero_de_voie_num,
  CASE WHEN NOT isnan(conso_annuelle_mwh) THEN conso_annuelle_mwh END AS conso_annuelle_mwh,
  CASE WHEN NOT isnan(conso_logement_mwh) THEN conso_logement_mwh END AS conso_logement_mwh,
  CASE WHEN NOT isnan(conso_logement_kwh) THEN conso_logement_kwh END AS conso_logement_kwh,
  numero_dpe,
  code_insee,
  etiquette_dpe,
  etiquette_ges,
  type_batiment,
  periode_construction,
  annee_construction,
  CASE WHEN NOT isnan(surface_habitable) THEN surface_habitable END AS surface_habitable,
  CASE WHEN NOT isnan(conso_5_usages_ep) THEN conso_5_usages_ep END AS conso_5_usages_ep,
  CASE WHEN NOT isnan(conso_5_usages_m2_ep) THEN conso_5_usages_m2_ep END AS conso_5_usages_m2_ep,
  CASE WHEN NOT isnan(conso_5_usages_ef) THEN conso_5_usages_ef END AS conso_5_usages_ef,
  CASE WHEN NOT isnan(conso_5_usages_m2_ef) THEN conso_5_usages_m2_ef END AS conso_5_usages_m2_ef,
  annee_dpe,
  date_etablissement_dpe,
  date_modif_dpe,
  ademe_qualite_isolation_enveloppe,
  ademe_type_installation_chauffage,
  annee_enedis,
  annee_dpe_matched,
  CASE WHEN NOT isnan(conso_chauffage_ef) THEN conso_chauffage_ef END AS conso_chauffage_ef,
  CASE WHEN NOT isnan(conso_ecs_ef) THEN conso_ecs_ef END AS conso_ecs_ef,
  CASE WHEN NOT isnan(conso_refroidissement_ef) THEN conso_refroidissement_ef END AS conso_refroidissement_ef,
  CASE WHEN NOT isnan(conso_eclairage_ef) THEN conso_eclairage_ef END AS conso_eclairage_ef,
  CASE WHEN NOT isnan(conso_auxiliaires_ef) THEN conso_auxiliaires_ef END AS conso_auxiliaires_ef
FROM linked_dwellings
