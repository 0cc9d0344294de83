-- One row of z-scores per candidate area.
SELECT postal_code, state, city,
       any_value(z) FILTER (feature = 'ratio_under_25k') AS z_ratio_under_25k,
       any_value(z) FILTER (feature = 'ratio_25k_to_50k') AS z_ratio_25k_to_50k,
       any_value(z) FILTER (feature = 'ratio_50k_to_75k') AS z_ratio_50k_to_75k,
       any_value(z) FILTER (feature = 'ratio_75k_to_100k') AS z_ratio_75k_to_100k,
       any_value(z) FILTER (feature = 'ratio_100k_to_200k') AS z_ratio_100k_to_200k,
       any_value(z) FILTER (feature = 'ratio_over_200k') AS z_ratio_over_200k,
       any_value(z) FILTER (feature = 'marriage_ratio_under_25k') AS z_marriage_ratio_under_25k,
       any_value(z) FILTER (feature = 'marriage_ratio_25k_to_50k') AS z_marriage_ratio_25k_to_50k,
       any_value(z) FILTER (feature = 'marriage_ratio_50k_to_75k') AS z_marriage_ratio_50k_to_75k,
       any_value(z) FILTER (feature = 'marriage_ratio_75k_to_100k') AS z_marriage_ratio_75k_to_100k,
       any_value(z) FILTER (feature = 'marriage_ratio_100k_to_200k') AS z_marriage_ratio_100k_to_200k,
       any_value(z) FILTER (feature = 'marriage_ratio_over_200k') AS z_marriage_ratio_over_200k,
       any_value(z) FILTER (feature = 'total_individuals') AS z_total_individuals
FROM feature_zscores
GROUP BY postal_code, state, city
