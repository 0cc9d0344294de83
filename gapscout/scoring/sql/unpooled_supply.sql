-- The supply rows with the businesses of the area's own state.
SELECT supply.*, coalesce(businesses, 0) AS own_supply
FROM area_supply AS supply
LEFT JOIN (SELECT category_group, postal_code, state, count(business_id) AS businesses FROM group_members GROUP BY ALL)
    USING (category_group, postal_code, state)
