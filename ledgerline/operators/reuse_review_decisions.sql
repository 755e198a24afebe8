-- continues returned_edits.sql
, trimmed_doi AS (
  SELECT material_id, lower(regexp_replace(doi, '^\s+|\s+$', '', 'g')) AS doi
  FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no DESC) = 1
),
item AS (
  SELECT material_id, substr(doi, 1, length(doi) - 4) AS publication, sent_class
  FROM trimmed_doi LEFT JOIN finished USING (material_id) WHERE length(doi) > 4
)
SELECT u.material_id, publication, count(*) AS decided_items, list_sort(list_distinct(list(d.sent_class))) AS classes
FROM item u JOIN item d USING (publication)
WHERE u.sent_class IS NULL AND d.sent_class IS NOT NULL
GROUP BY u.material_id, publication
