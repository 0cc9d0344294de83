-- The scores fitted state by state.
SELECT category_group, postal_code, state, scores.current_supply, success_threshold IS NOT NULL AS is_anchor,
       similarity_score, opportunity_score
FROM area_scores(candidate_areas => areas_by_state) AS scores
LEFT JOIN anchor_areas(candidate_areas => areas_by_state) USING (category_group, postal_code, state)
