-- Supply and mean success of the current records per group and postal code.
SELECT category_group, postal_code, count(*) AS current_supply, coalesce(avg(business_success), 0) AS avg_success
FROM listing_members(listings => current_listings)
GROUP BY ALL
