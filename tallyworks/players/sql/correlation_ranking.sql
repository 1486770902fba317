-- The nine attributes ranked by their correlation with market value.
WITH correlations AS (
    SELECT corr(
        COLUMNS('^(pace|shooting|passing|dribbling|defending|physic|overall|potential|age)$'),
        value_eur
    )
    FROM players
    WHERE pace IS NOT NULL
)
SELECT attribute, round(TRY_CAST(pearson AS DECIMAL(38, 9)), 3)::DOUBLE AS correlation
FROM correlations UNPIVOT INCLUDE NULLS (pearson FOR attribute IN (COLUMNS(*)))
ORDER BY correlation DESC, attribute
