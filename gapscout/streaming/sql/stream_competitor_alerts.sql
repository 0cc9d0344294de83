-- The updates that report a business in the best tenth of its group's areas.
SELECT update_id, category_group, postal_code, state, business_id, changed_at, score_rank, opportunity_score
FROM reported_members JOIN area_scores USING (category_group, postal_code, state)
WHERE business_id IS NOT NULL AND score_rank <= ceil(area_total / 10)
