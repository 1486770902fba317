-- The six skills as z-scores. A constant skill scores 0.
SELECT
    player_id,
    coalesce((pace - avg(pace) OVER ()) / nullif(stddev_pop(pace) OVER (), 0), 0)
        AS pace_z,
    coalesce((shooting - avg(shooting) OVER ()) / nullif(stddev_pop(shooting) OVER (), 0), 0)
        AS shooting_z,
    coalesce((passing - avg(passing) OVER ()) / nullif(stddev_pop(passing) OVER (), 0), 0)
        AS passing_z,
    coalesce((dribbling - avg(dribbling) OVER ()) / nullif(stddev_pop(dribbling) OVER (), 0), 0)
        AS dribbling_z,
    coalesce((defending - avg(defending) OVER ()) / nullif(stddev_pop(defending) OVER (), 0), 0)
        AS defending_z,
    coalesce((physic - avg(physic) OVER ()) / nullif(stddev_pop(physic) OVER (), 0), 0)
        AS physic_z
FROM players
WHERE pace + shooting + passing + dribbling + defending + physic IS NOT NULL
