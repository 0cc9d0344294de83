-- The newer profile of each area, or else the stored one, and how far it moved.
WITH merged AS (
    SELECT * FROM ingest_income_files
    UNION ALL
    SELECT * FROM area_profiles ANTI JOIN ingest_income_files USING (postal_code, state)
)
SELECT merged.*,
       CASE WHEN later.state IS NULL THEN 'carried' WHEN earlier.state IS NULL THEN 'inserted' ELSE 'updated' END
           AS status,
       earlier.total_individuals AS previous_individuals,
       (abs(later.ratio_under_25k - earlier.ratio_under_25k)
        + abs(later.ratio_25k_to_50k - earlier.ratio_25k_to_50k)
        + abs(later.ratio_50k_to_75k - earlier.ratio_50k_to_75k)
        + abs(later.ratio_75k_to_100k - earlier.ratio_75k_to_100k)
        + abs(later.ratio_100k_to_200k - earlier.ratio_100k_to_200k)
        + abs(later.ratio_over_200k - earlier.ratio_over_200k)) / 2 AS share_shift
FROM merged
LEFT JOIN area_profiles AS earlier USING (postal_code, state)
LEFT JOIN ingest_income_files AS later USING (postal_code, state)
