-- Each group's ten best areas in each state.
SELECT category_group, state,
       row_number() OVER (PARTITION BY category_group, state
                          ORDER BY round(opportunity_score, 9) DESC, postal_code) AS state_rank,
       postal_code, city, opportunity_score, current_supply, score_rank
FROM area_scores
QUALIFY state_rank <= 10
