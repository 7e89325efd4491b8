-- Every unsubmitted work against every submitted one, by shared words over all words of both titles.
WITH w AS (
  SELECT pub_id, pub_id IN (SELECT pub_id FROM ledger) AS submitted,
         list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM publication WHERE title IS NOT NULL
), pairs AS (
  SELECT a.pub_id, b.pub_id AS other, len(list_intersect(a.words, b.words)) AS shared,
         len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)) AS total
  FROM w a JOIN w b ON NOT a.submitted AND b.submitted AND len(a.words) > 0 AND len(b.words) > 0
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY pub_id) AS lookalikes,
         row_number() OVER (PARTITION BY pub_id ORDER BY shared / total DESC, other) AS rn
  FROM pairs WHERE 5 * shared >= 4 * total
)
SELECT pub_id, other AS submitted_pub_id, shared / total AS similarity, lookalikes FROM ranked WHERE rn = 1
