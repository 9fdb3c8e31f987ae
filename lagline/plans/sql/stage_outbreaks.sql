-- uses: typed_outbreaks
SELECT row_number() OVER (
           ORDER BY year, month, state, etiology, primary_mode, serotype_or_genotype,
                    etiology_status, setting, illnesses, hospitalizations, deaths, food_vehicle,
                    food_contaminated_ingredient, ifsac_category, water_exposure, water_type,
                    animal_type
       ) AS outbreak_id,
       year_number AS outbreak_year, month_number AS outbreak_month, state, primary_mode,
       etiology AS pathogen_raw, etiology_status, setting, food_vehicle,
       food_contaminated_ingredient, ifsac_category AS food_category,
       illnesses_number AS illnesses, hospitalizations_number AS hospitalizations,
       deaths_number AS deaths,
       CASE WHEN year_number BETWEEN 1000 AND 9999 AND month_number BETWEEN 1 AND 12
            THEN make_date(year_number, month_number, 1) END AS outbreak_date
FROM typed_outbreaks
