-- Each group's twenty best areas by the current records.
SELECT category_group, score_rank, postal_code, state, opportunity_score, current_supply
FROM area_scores(listings => current_listings)
WHERE score_rank <= 20
