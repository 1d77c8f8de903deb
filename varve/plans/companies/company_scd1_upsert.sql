WITH latest AS (
    SELECT * FROM company_updates
    WHERE company_symbol IS NOT NULL AND exchange_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_symbol, exchange_key ORDER BY created_at DESC, company_key DESC) = 1
), paired AS (
    SELECT company_symbol, exchange_key, d, s,
           CASE WHEN d.company_key IS NULL THEN 'inserted'
                WHEN s.created_at > coalesce(d.created_at, '-infinity') THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM (FROM dim_company WHERE is_current) AS d FULL JOIN latest AS s USING (company_symbol, exchange_key)
)
SELECT coalesce(d.company_key, s.company_key) AS company_key, company_symbol, exchange_key,
       if(merge_action = 'kept', d.company_fullname, s.company_fullname) AS company_fullname,
       if(merge_action = 'kept', d.phone, s.phone) AS phone,
       if(merge_action = 'kept', d.website, s.website) AS website,
       if(merge_action = 'kept', d.created_at, s.created_at) AS created_at, merge_action
FROM paired
