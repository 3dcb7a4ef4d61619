SELECT numero_dpe,
  CASE WHEN regexp_full_match(regexp_replace(date_etablissement_dpe, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_etablissement_dpe, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date_etablissement_dpe,
  CASE WHEN regexp_full_match(regexp_replace(date_fin_validite_dpe, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_fin_validite_dpe, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date_fin_validite_dpe,
  CASE WHEN regexp_full_match(regexp_replace(date_reception_dpe, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_reception_dpe, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date_reception_dpe,
  CASE WHEN regexp_full_match(regexp_replace(date_visite_diagnostiqueur, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_visite_diagnostiqueur, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date_visite_diagnostiqueur,
  CASE WHEN regexp_full_match(regexp_replace(date_derniere_modification_dpe, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_derniere_modification_dpe, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date_derniere_modification_dpe,
  CAST(year(CASE WHEN regexp_full_match(regexp_replace(date_derniere_modification_dpe, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_derniere_modification_dpe, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS annee_dpe
FROM certificates
