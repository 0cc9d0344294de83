-- The new businesses in each tenth of a group's ranked areas.
WITH opened AS (
    SELECT category_group, postal_code, state, count(*) AS opened
    FROM listing_members(listings => current_listings) ANTI JOIN listings USING (business_id)
    GROUP BY ALL
)
SELECT category_group, (10 * (score_rank - 1) // area_total + 1)::INTEGER AS decile, count(*) AS area_count,
       avg(opportunity_score) AS mean_score, sum(total_individuals) AS total_individuals,
       coalesce(sum(opened), 0)::BIGINT AS openings,
       CASE WHEN sum(total_individuals) > 0 THEN openings / sum(total_individuals) ELSE 0 END AS opening_rate
FROM area_scores LEFT JOIN opened USING (category_group, postal_code, state)
GROUP BY category_group, decile
