WITH r AS (
  SELECT query, received_at, http_status, features[1] AS f,
    regexp_replace(query, '^\s+|\s+$', '', 'g') <> '' AND http_status = 200 AND coalesce(len(features), 0) > 0 AS ok
  FROM geocode_responses),
flat AS (
  SELECT query AS adresse_clean,
    CASE WHEN ok THEN f.properties.label END AS adress_ban,
    CASE WHEN ok THEN f.geometry.coordinates[2] END AS ban_lat,
    CASE WHEN ok THEN f.geometry.coordinates[1] END AS ban_lon,
    CASE WHEN ok THEN f.properties.score END AS ban_score,
    CASE WHEN ok THEN f.properties.id END AS ban_id,
    received_at AS geocoded_at,
    row_number() OVER (PARTITION BY query ORDER BY received_at DESC, (http_status = 200) DESC) AS rn
  FROM r)
SELECT adresse_clean, adress_ban, ban_lat, ban_lon, ban_score, ban_id, geocoded_at FROM geocodes
UNION ALL
SELECT adresse_clean, adress_ban, ban_lat, ban_lon, ban_score, ban_id, geocoded_at FROM flat
WHERE rn = 1 AND adresse_clean NOT IN (SELECT adresse_clean FROM geocodes)
