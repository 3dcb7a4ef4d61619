SELECT annee, adresse, code_commune, nombre_de_logements, consommation_annuelle_totale_de_l_adresse_mwh,
  CASE WHEN nombre_de_logements > 0 AND NOT isnan(consommation_annuelle_totale_de_l_adresse_mwh)
    THEN consommation_annuelle_totale_de_l_adresse_mwh / nombre_de_logements END AS conso_par_logement_MWh,
  CASE WHEN nombre_de_logements > 0 AND NOT isnan(consommation_annuelle_totale_de_l_adresse_mwh)
    THEN consommation_annuelle_totale_de_l_adresse_mwh / nombre_de_logements END * 1000.0 AS conso_par_logement_kWh
FROM meter_readings
