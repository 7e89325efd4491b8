-- Compare what the ledger says about each upload with the files of the registry's record.
WITH sent AS (
  SELECT registry_id, bool_or(coalesce(media_response_code < 300, false) AND media_deleted IS NOT TRUE) AS sent,
         list(DISTINCT lower(substring(ark, 12))) FILTER (substring(ark, 12) <> '') AS repo_ids
  FROM ledger GROUP BY registry_id
), held AS (
  SELECT registry_id, any_value(media) AS media FROM registry_record GROUP BY registry_id
), urls AS (
  SELECT registry_id,
         list_sort(list_distinct(list_filter(flatten(list_transform(coalesce(media, []), lambda m: list_transform(coalesce(m.files, []), lambda f: f.url))),
                                             lambda u: u <> ''))) AS file_urls
  FROM held
), judged AS (
  SELECT registry_id, file_urls,
    CASE WHEN sent AND len(file_urls) = 0 THEN 'missing'
         WHEN NOT sent AND len(file_urls) > 0 THEN 'unrecorded'
         WHEN sent AND len(repo_ids) > 0
              AND NOT list_bool_or(flatten(list_transform(file_urls, lambda u: list_transform(repo_ids, lambda r: contains(lower(u), r))))) THEN 'other item'
    END AS problem
  FROM sent JOIN urls USING (registry_id)
)
SELECT registry_id, problem, file_urls FROM judged WHERE problem IS NOT NULL
