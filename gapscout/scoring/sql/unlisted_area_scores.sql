-- The scores of the areas without a listing, rescaled with the ranges of the candidate areas.
SELECT category_group, postal_code, state, total_individuals, similarity_score, opportunity_score
FROM area_scores(score_components => unlisted_components, component_ranges => component_ranges)
