SELECT row_number() OVER (ORDER BY amc_id) AS amc_key, amc_id,
       first(trim(amc_name, ' ') ORDER BY received_at DESC, trim(amc_name, ' '))
           FILTER (amc_name IS NOT NULL) AS amc_name
FROM schemes WHERE amc_id IS NOT NULL
GROUP BY amc_id
