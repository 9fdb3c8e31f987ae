-- uses: candidates
SELECT pathogen_keyword, outbreaks_before, avg_days_before, outbreaks_after, avg_days_after,
       (share_before + share_after) / 2 * ifnull(avg_days_after - avg_days_before, 0)
           AS days_from_speed,
       (share_after - share_before) * list_avg([avg_days_before, avg_days_after]) AS days_from_mix
FROM (
    SELECT pathogen_keyword,
           count(*) FILTER (outbreak_year < 2011) AS outbreaks_before,
           count(*) FILTER (outbreak_year >= 2011) AS outbreaks_after,
           avg(days_to_recall) FILTER (outbreak_year < 2011) AS avg_days_before,
           avg(days_to_recall) FILTER (outbreak_year >= 2011) AS avg_days_after,
           outbreaks_before / nullif(sum(outbreaks_before) OVER (), 0) AS share_before,
           outbreaks_after / nullif(sum(outbreaks_after) OVER (), 0) AS share_after
    FROM candidates
    WHERE preference = 1
    GROUP BY pathogen_keyword
)
