-- For each audit entry, look up the latest comment on its record that isn't later.
WITH said AS (
  SELECT DISTINCT registry_id, seq, state, comments[1].text AS comment_text,
         CAST(CAST(CASE WHEN regexp_matches(date_added, '(Z|[+-][0-9:]+)$') AND date_added LIKE '%:%' THEN date_added
                        ELSE date_added || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS comment_at
  FROM registry_comment
), logs AS (
  SELECT registry_id, any_value(audit_logs) AS audit_logs FROM registry_record GROUP BY registry_id
), entries AS (
  SELECT registry_id, unnest(range(len(audit_logs))) AS position, unnest(audit_logs) AS e FROM logs
), timed AS (
  SELECT *, CAST(CAST(CASE WHEN regexp_matches(e.audit_date, 'T.*(Z|[+-][0-9:]+)$') THEN e.audit_date
                           ELSE e.audit_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS audit_at
  FROM entries
)
SELECT t.registry_id, CAST(t.position AS INT) AS position, t.audit_at, t.e.type AS type, t.e.status AS status,
       s.seq AS comment_seq, s.state AS comment_state, s.comment_at, s.comment_text
FROM timed t LEFT JOIN said s
  ON s.registry_id = t.registry_id AND s.comment_at <= t.audit_at
 AND NOT EXISTS (SELECT 1 FROM said x WHERE x.registry_id = s.registry_id AND x.comment_at <= t.audit_at
                 AND (x.comment_at, x.seq) > (s.comment_at, s.seq))
