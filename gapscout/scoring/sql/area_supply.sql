-- Supply, mean success and density of each group in each candidate area, pooled by postal code.
WITH pooled AS (
    SELECT category_group, postal_code, count(business_id) AS businesses, avg(business_success) AS success
    FROM group_members
    GROUP BY ALL
), wanted AS (
    SELECT unnest((SELECT list(category_group) FROM default_groups)) AS category_group, * FROM candidate_areas
)
SELECT category_group, postal_code, state, city, total_individuals,
       coalesce(businesses, 0) AS current_supply,
       coalesce(success, 0) AS avg_success,
       CASE WHEN total_individuals > 0 THEN current_supply / total_individuals ELSE 0 END AS current_density
FROM wanted LEFT JOIN pooled USING (category_group, postal_code)
