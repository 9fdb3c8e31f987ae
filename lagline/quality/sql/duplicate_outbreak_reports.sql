-- uses: stage_outbreaks
SELECT outbreak_id, first(outbreak_id) OVER same AS kept_outbreak_id,
       count(*) OVER same AS group_size,
       hospitalizations IS DISTINCT FROM first(hospitalizations) OVER same
           OR deaths IS DISTINCT FROM first(deaths) OVER same AS outcomes_differ
FROM stage_outbreaks
WHERE outbreak_date IS NOT NULL AND illnesses IS NOT NULL
WINDOW same AS (
    PARTITION BY outbreak_date, illnesses, lower(trim(state, ' ')), lower(trim(pathogen_raw, ' ')),
                 lower(trim(setting, ' ')), lower(trim(food_vehicle, ' '))
    ORDER BY outbreak_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY outbreak_id <> kept_outbreak_id
