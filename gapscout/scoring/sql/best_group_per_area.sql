-- The two groups for which each area scores highest.
SELECT postal_code, state, city, category_group AS best_group, opportunity_score AS best_score,
       current_supply AS best_supply,
       lead(category_group) OVER choices AS second_group, lead(opportunity_score) OVER choices AS second_score
FROM area_scores
WINDOW choices AS (PARTITION BY postal_code, state ORDER BY round(opportunity_score, 9) DESC, category_group)
QUALIFY row_number() OVER choices = 1
