-- uses: stage_outbreaks, tag_outbreaks, recall_mentions
-- Every outbreak, map row and recall that could be matched; `preference` 1 is the one that is.
SELECT *,
       recall_initiation_date - outbreak_date AS days_to_recall,
       row_number() OVER (
           PARTITION BY outbreak_id
           ORDER BY recall_initiation_date, recall_number, pathogen_category, pathogen_keyword,
                    fda_keyword, classification, reason_for_recall, recalling_firm,
                    product_description
       ) AS preference
FROM stage_outbreaks
JOIN (SELECT outbreak_id, pathogen_keyword, fda_keyword FROM tag_outbreaks) USING (outbreak_id)
JOIN recall_mentions USING (pathogen_keyword, fda_keyword)
WHERE recall_initiation_date BETWEEN outbreak_date AND outbreak_date + 180
