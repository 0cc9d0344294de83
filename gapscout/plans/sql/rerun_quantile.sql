-- The anchor quantile with which the shopping mart is published again.
SELECT 0.90::DOUBLE AS quantile
