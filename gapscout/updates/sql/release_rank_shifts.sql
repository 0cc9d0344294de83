-- Each area's score and rank under the older and the newer income release.
SELECT category_group, postal_code, state,
       earlier.opportunity_score AS old_score, earlier.score_rank AS old_rank,
       later.opportunity_score AS new_score, later.score_rank AS new_rank, old_rank - new_rank AS rank_gain
FROM score_breakdown AS earlier
FULL JOIN score_breakdown(income_brackets => read_income_files) AS later USING (category_group, postal_code, state)
