-- The reported listings per week of change, group and state, and how many came after that week.
SELECT date_trunc('week', timezone('UTC', changed_at))::DATE AS week_start, category_group, state,
       count(*) AS update_count,
       count(*) FILTER (
           timezone('UTC', received_at) >= date_trunc('week', timezone('UTC', changed_at)) + INTERVAL 7 DAY
       ) AS late_count
FROM reported_members
WHERE changed_at IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
