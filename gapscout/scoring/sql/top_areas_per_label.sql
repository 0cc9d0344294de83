-- The ten best areas for each widespread label.
SELECT category_group AS label, score_rank, postal_code, state, supplied_areas, current_supply,
       similarity_score, opportunity_score
FROM area_scores(default_groups => label_groups) JOIN label_groups USING (category_group)
WHERE score_rank <= 10
