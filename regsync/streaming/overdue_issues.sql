-- Look up the next closing comment of every opened issue, then keep the issues that weren't closed in time.
WITH said AS (
  SELECT DISTINCT registry_id, seq, state,
         CAST(CAST(CASE WHEN regexp_matches(date_added, 'T.*(Z|[+-][0-9:]+)$') THEN date_added
                        ELSE date_added || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS said_at
  FROM registry_comment
), issues AS (
  SELECT o.registry_id, o.seq, o.said_at AS opened_at, o.said_at + INTERVAL 336 HOURS AS due_at,
         (SELECT min(c.said_at) FROM said c
          WHERE c.registry_id = o.registry_id AND c.state = 'C' AND (c.said_at, c.seq) > (o.said_at, o.seq)) AS closed_at
  FROM said o WHERE o.state = 'O'
)
SELECT * FROM issues
WHERE due_at < TIMESTAMP '2027-01-01 00:00:00' AND (closed_at IS NULL OR closed_at > due_at)
