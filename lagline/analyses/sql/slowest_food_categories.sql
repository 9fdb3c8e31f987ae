-- uses: match_first_recall
SELECT row_number() OVER (ORDER BY avg_days_to_recall DESC, food_category) AS place, *
FROM (
    SELECT ifnull(food_category, 'Unknown') AS food_category, count(*) AS matched_outbreaks,
           avg(days_to_recall) AS avg_days_to_recall
    FROM match_first_recall
    GROUP BY 1
)
QUALIFY place <= 5
