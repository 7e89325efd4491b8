-- Score every other abstract against that of each unsubmitted work, and keep the ten best.
WITH open_works AS (
  WITH works AS (
    SELECT DISTINCT p.pub_id
    FROM publication p
    JOIN grant_link gl ON gl.pub_id = p.pub_id
    JOIN funding_grant g ON g.grant_id = gl.grant_id AND lower(g.funder_name) LIKE '%usdoe%'
    JOIN user_link ul ON ul.pub_id = p.pub_id
    JOIN lab_user u ON u.user_id = ul.user_id AND lower(u.primary_group) LIKE '%kxl%'
    WHERE lower(rtrim(p.pub_type)) IN ('book', 'chapter', 'conference papers', 'internet publication',
                                       'journal article', 'poster', 'report')
      AND p.reporting_date >= DATE '2025-10-01'
  ), latest AS (
    SELECT * FROM (
      SELECT r.*, row_number() OVER (PARTITION BY pub_id ORDER BY record_id DESC) AS rn
      FROM pub_record r
      WHERE lower(rtrim(source)) = 'campusrepo' AND created_when >= TIMESTAMP '2025-10-01 00:00:00'
    ) x WHERE rn = 1
  ), cands AS (
    SELECT DISTINCT w.pub_id, l.record_id, l.repo_id, l.doi
    FROM works w
    JOIN latest l ON l.pub_id = w.pub_id
    JOIN record_file f ON f.record_id = l.record_id
    WHERE f.filename IS NOT NULL AND f.file_url IS NOT NULL AND f.file_key IS NOT NULL
      AND lower(f.file_key) NOT LIKE '%/supp/%'
      AND (f.embargo_release_date IS NULL OR f.embargo_release_date < TIMESTAMP '2027-01-01 00:00:00')
  )
  SELECT c.pub_id, c.record_id, c.repo_id, c.doi
  FROM cands c
  LEFT JOIN ledger l
    ON lower(rtrim(c.doi)) = lower(rtrim(l.doi))
    OR lower(rtrim(c.repo_id)) = lower(rtrim(substring(l.ark, 12)))
  WHERE l.id IS NULL
), abstracts AS (
  SELECT pub_id, regexp_extract_all(lower(abstract), '[\p{L}\p{Nd}]+') AS words
  FROM pub_record r
  WHERE record_id = (SELECT max(record_id) FROM pub_record x WHERE x.pub_id = r.pub_id AND x.abstract IS NOT NULL)
), texts AS (
  SELECT pub_id, words, len(words) AS l FROM abstracts WHERE len(words) > 0
), times AS (
  SELECT pub_id, l, word, count(*) AS f FROM (SELECT pub_id, l, unnest(words) AS word FROM texts) GROUP BY ALL
), known AS (
  SELECT word, count(*) AS n FROM times GROUP BY word
), totals AS (
  SELECT count(*) AS n_works, avg(l) AS mean_l FROM texts
), scores AS (
  SELECT q.pub_id, d.pub_id AS related_pub_id,
         sum(ln(1 + (n_works - n + 0.5) / (n + 0.5)) * 2.2 * d.f / (d.f + 1.2 * (0.25 + 0.75 * d.l / mean_l))) AS score
  FROM times q JOIN times d ON d.word = q.word AND d.pub_id <> q.pub_id JOIN known k ON k.word = q.word, totals
  WHERE q.pub_id IN (SELECT pub_id FROM open_works)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pub_id ORDER BY round(score, 6) DESC, related_pub_id) AS rank FROM scores
)
SELECT pub_id, CAST(rank AS INT) AS rank, related_pub_id, score FROM ranked WHERE rank <= 10
