-- The marts of the current records, with the score and supply from before the updates.
SELECT later.*, earlier.opportunity_score AS previous_score, earlier.current_supply AS previous_supply
FROM unclustered_marts(listings => current_listings) AS later
LEFT JOIN unclustered_marts AS earlier USING (category_group, postal_code, state)
