-- The slug, matches and status of each group of the catalog.
WITH named AS (
    SELECT group_id, [label FOR label IN coalesce(labels, []) IF label IS NOT NULL] AS given,
           replace(replace(lower(coalesce(array_to_string(given, '_'), '')), ' & ', '_'), ' ', '_') AS category_group
    FROM category_groups
), matches AS (
    SELECT group_id, count(DISTINCT src_order) AS matched,
           list(DISTINCT label ORDER BY label) FILTER (src_order IS NULL) AS unmatched
    FROM (SELECT group_id, unnest(given) AS label FROM named) LEFT JOIN held_labels USING (label)
    GROUP BY group_id
)
SELECT group_id, category_group, coalesce(matched, 0) AS listing_count, coalesce(unmatched, []) AS unknown_labels,
       CASE WHEN len(given) = 0 THEN 'no_labels'
            WHEN count(*) OVER (PARTITION BY category_group) > 1 THEN 'slug_clash'
            WHEN listing_count = 0 THEN 'no_listings'
            ELSE 'ok' END AS status
FROM named LEFT JOIN matches USING (group_id)
