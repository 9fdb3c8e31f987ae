-- uses: candidates
SELECT outbreak_id, outbreak_date, outbreak_year, outbreak_month, state, pathogen_raw,
       food_category, illnesses, hospitalizations, deaths, recall_number, recall_initiation_date,
       recalling_firm, classification, is_high_severity, product_description, reason_for_recall,
       pathogen_category, days_to_recall
FROM candidates
WHERE preference = 1
