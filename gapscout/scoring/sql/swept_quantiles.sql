-- The anchor quantiles that the sweep compares.
SELECT unnest([0.80, 0.90, 0.95, 0.99]::DOUBLE[]) AS quantile
