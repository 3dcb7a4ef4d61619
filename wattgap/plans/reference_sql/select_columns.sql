SELECT numero_dpe, adresse_ban, etiquette_dpe, type_batiment, surface_habitable_logement,
  conso_5_usages_par_m2_ep, conso_5_usages_ef, qualite_isolation_plancher_bas, code_postal_brut, nom_commune_brut
FROM certificates
