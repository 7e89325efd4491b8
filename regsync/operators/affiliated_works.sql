-- Works linked to users whose primary group contains 'kxl' (any case), with the number of such users.
SELECT ul.pub_id, count(DISTINCT ul.user_id) AS matching_users
FROM user_link ul
JOIN lab_user u ON u.user_id = ul.user_id
WHERE lower(u.primary_group) LIKE '%kxl%'
  AND ul.pub_id IN (SELECT pub_id FROM publication)
GROUP BY ul.pub_id
