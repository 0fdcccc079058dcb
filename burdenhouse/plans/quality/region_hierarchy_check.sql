WITH RECURSIVE ancestors(region_id, ancestor_id) AS (
    SELECT region_id, parent_region_id FROM dim_region
    UNION
    SELECT ancestors.region_id, above.parent_region_id
    FROM ancestors JOIN dim_region AS above ON above.region_id = ancestor_id
)
SELECT region_id, 'cycle' AS problem, min(ancestor_id) AS related_id
FROM ancestors
GROUP BY region_id
HAVING bool_or(ancestor_id = region_id)
UNION ALL
SELECT own.region_id, if(parent.region_id IS NULL, 'unknown_parent', 'foreign_parent'),
       own.parent_region_id
FROM dim_region AS own LEFT JOIN dim_region AS parent ON parent.region_id = own.parent_region_id
WHERE own.parent_region_id IS NOT NULL
  AND (parent.region_id IS NULL OR parent.country_id <> own.country_id)
