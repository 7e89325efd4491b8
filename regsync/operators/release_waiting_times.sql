-- The share of submissions of each type that still wait after each day, by plain counting.
WITH first_row AS (
  SELECT * FROM ledger l WHERE id = (SELECT min(id) FROM ledger x WHERE x.registry_id = l.registry_id)
), waits AS (
  SELECT coalesce((SELECT lower(trim(pub_type)) FROM publication p WHERE p.pub_id = f.pub_id), 'unknown') AS pub_type,
         coalesce(r.outcome = 'released' AND r.reviewed_on <= DATE '2027-06-30', false) AS released,
         greatest(0, CASE WHEN r.outcome = 'released' AND r.reviewed_on <= DATE '2027-06-30' THEN r.reviewed_on
                          ELSE DATE '2027-06-30' END - f.date_stamp) AS wait
  FROM first_row f LEFT JOIN review_outcome r ON r.registry_id = f.registry_id
  WHERE r.outcome IS DISTINCT FROM 'released' OR r.reviewed_on IS NOT NULL
), days AS (
  SELECT pub_type, wait AS day, count(*) AS released,
         (SELECT count(*) FROM waits x WHERE x.pub_type = w.pub_type AND x.wait >= w.wait) AS at_risk
  FROM waits w WHERE released GROUP BY pub_type, wait
)
SELECT pub_type, CAST(day AS INT) AS day, at_risk, released,
       (SELECT product(1 - x.released / x.at_risk) FROM days x WHERE x.pub_type = d.pub_type AND x.day <= d.day) AS still_waiting
FROM days d
