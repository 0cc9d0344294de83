-- Each group's businesses per state at the end of each month.
SELECT month_start, category_group, members.state, count(*) AS supply
FROM listing_members(listings => month_end_listings) AS members JOIN month_end_listings USING (src_order)
WHERE members.state IS NOT NULL
GROUP BY ALL
