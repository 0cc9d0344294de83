-- Each group's areas by falling similarity, then rising supply.
SELECT category_group, postal_code, state, city, similarity_score, current_supply,
       row_number() OVER (PARTITION BY category_group
                          ORDER BY round(similarity_score, 9) DESC, current_supply, postal_code, state) AS gap_rank
FROM score_components
