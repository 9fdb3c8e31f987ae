-- The raw outbreaks that staging keeps, each numeric text followed by the number that it names.
SELECT *,
       CASE WHEN regexp_full_match(COLUMNS('^(year|month|illnesses|hospitalizations|deaths)$'),
                                   ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
            THEN trim(COLUMNS('^(year|month|illnesses|hospitalizations|deaths)$'))
                 ::DECIMAL(18, 0)::BIGINT END AS '\1_number'
FROM raw_outbreaks
WHERE primary_mode = 'Food' AND year IS NOT NULL AND length(etiology) > 0
