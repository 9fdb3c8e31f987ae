-- uses: candidates
SELECT outbreak_id, recall_number, recall_initiation_date, pathogen_category,
       days_to_recall, days_to_recall - plain_days AS extra_days
FROM (SELECT *, min(days_to_recall) OVER (PARTITION BY outbreak_id) AS plain_days FROM candidates),
     (SELECT lower(product_description) AS product,
             lower(trim(unnest(string_split(food_vehicle, ';')), ' ')) AS food),
     (SELECT unnest(generate_series(1, length(product))) AS i WHERE strpos(product, food) > 0)
WHERE food <> ''
  AND substr(product, i, length(food)) = food
  AND NOT regexp_matches(substr(' ' || product, i, 1) || substr(product, i + length(food), 1), '\pL')
QUALIFY row_number() OVER (PARTITION BY outbreak_id ORDER BY preference) = 1
