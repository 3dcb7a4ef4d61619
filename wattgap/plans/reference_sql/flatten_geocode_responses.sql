WITH r AS (
  SELECT query, received_at, features[1] AS f,
    regexp_replace(query, '^\s+|\s+$', '', 'g') <> '' AND http_status = 200 AND coalesce(len(features), 0) > 0 AS ok
  FROM geocode_responses)
SELECT query AS adresse_clean,
  CASE WHEN ok THEN f.properties.label END AS adress_ban,
  CASE WHEN ok THEN f.geometry.coordinates[2] END AS ban_lat,
  CASE WHEN ok THEN f.geometry.coordinates[1] END AS ban_lon,
  CASE WHEN ok THEN f.properties.score END AS ban_score,
  CASE WHEN ok THEN f.properties.id END AS ban_id,
  received_at
FROM r
