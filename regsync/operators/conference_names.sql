-- Conference name of reports, posters and conference papers, else the lowest-id record's name.
SELECT p.pub_id,
  CASE WHEN lower(rtrim(p.pub_type)) IN ('report', 'poster', 'conference papers') THEN
    coalesce(p.conference_name,
             (SELECT r.conference_name FROM pub_record r
              WHERE r.pub_id = p.pub_id AND r.conference_name IS NOT NULL
              ORDER BY r.record_id LIMIT 1))
  END AS conference_name
FROM publication p
