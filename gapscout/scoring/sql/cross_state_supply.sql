-- Pooled and own supply of the areas that share their postal code.
SELECT category_group, postal_code, state,
       count(*) OVER (PARTITION BY category_group, postal_code) AS state_count,
       current_supply AS pooled_supply, own_supply, current_density AS pooled_density,
       CASE WHEN total_individuals > 0 THEN own_supply / total_individuals ELSE 0 END AS own_density
FROM unpooled_supply
QUALIFY state_count > 1
