-- Nine attributes' correlations with market value. An undefined correlation is null.
SELECT
    round(TRY_CAST(corr(value_eur, pace) AS DECIMAL(38, 9)), 3)::DOUBLE AS pace_corr,
    round(TRY_CAST(corr(value_eur, shooting) AS DECIMAL(38, 9)), 3)::DOUBLE AS shooting_corr,
    round(TRY_CAST(corr(value_eur, passing) AS DECIMAL(38, 9)), 3)::DOUBLE AS passing_corr,
    round(TRY_CAST(corr(value_eur, dribbling) AS DECIMAL(38, 9)), 3)::DOUBLE AS dribbling_corr,
    round(TRY_CAST(corr(value_eur, defending) AS DECIMAL(38, 9)), 3)::DOUBLE AS defending_corr,
    round(TRY_CAST(corr(value_eur, physic) AS DECIMAL(38, 9)), 3)::DOUBLE AS physic_corr,
    round(TRY_CAST(corr(value_eur, overall) AS DECIMAL(38, 9)), 3)::DOUBLE AS overall_corr,
    round(TRY_CAST(corr(value_eur, potential) AS DECIMAL(38, 9)), 3)::DOUBLE AS potential_corr,
    round(TRY_CAST(corr(value_eur, age) AS DECIMAL(38, 9)), 3)::DOUBLE AS age_corr
FROM players
WHERE pace IS NOT NULL
