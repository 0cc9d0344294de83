-- Each area's score and rank when every listing counts, and when each business counts once.
SELECT category_group, postal_code, state,
       earlier.opportunity_score AS old_score, earlier.score_rank AS old_rank,
       later.opportunity_score AS new_score, later.score_rank AS new_rank, old_rank - new_rank AS rank_gain
FROM score_breakdown AS earlier
FULL JOIN score_breakdown(listings => last_delivered_listings) AS later USING (category_group, postal_code, state)
