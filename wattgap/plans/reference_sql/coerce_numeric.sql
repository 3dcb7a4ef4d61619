WITH t AS (
  SELECT numero_dpe, numero_voie_ban, code_postal_brut,
    regexp_replace(numero_voie_ban, '^\s+|\s+$', '', 'g') AS nv,
    regexp_replace(code_postal_brut, '^\s+|\s+$', '', 'g') AS cp
  FROM certificates)
SELECT numero_dpe, numero_voie_ban,
  CASE WHEN regexp_full_match(nv, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round_even(CAST(nv AS DOUBLE), 0) AS INTEGER) END
    AS numero_voie_num,
  code_postal_brut,
  CASE WHEN regexp_full_match(cp, '[0-9]+(\.[0-9]+)?') THEN CAST(cp AS DOUBLE) END AS code_postal_num
FROM t
