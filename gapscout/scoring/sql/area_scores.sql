-- Each area's rescaled components, score and rank for each group.
WITH scored AS (
    SELECT *,
           CASE WHEN max_similarity - min_similarity < 1e-12 THEN 0
                ELSE (similarity_score - min_similarity) / (max_similarity - min_similarity) END AS similarity_norm,
           CASE WHEN max_density - min_density < 1e-12 THEN 0
                ELSE (log_density - min_density) / (max_density - min_density) END AS density_norm,
           CASE WHEN max_population - min_population < 1e-12 THEN 0
                ELSE (log_population - min_population) / (max_population - min_population) END AS population_norm,
           0.60 * similarity_norm + 0.25 * (1 - density_norm) + 0.15 * population_norm AS opportunity_score
    FROM score_components JOIN component_ranges USING (category_group, scope, quantile)
)
SELECT *, count(*) OVER mart AS area_total,
       row_number() OVER (mart ORDER BY round(opportunity_score, 9) DESC, postal_code, state) AS score_rank
FROM scored
WINDOW mart AS (PARTITION BY category_group, scope, quantile)
