WITH RECURSIVE contacts AS (
    SELECT symbol, 'website' AS kind, website AS contact FROM bronze_profiles WHERE website <> ''
    UNION SELECT symbol, 'phone', phone FROM bronze_profiles WHERE phone <> ''
), links AS (
    SELECT DISTINCT a.symbol AS here, b.symbol AS there
    FROM contacts AS a JOIN contacts AS b USING (kind, contact)
), reachable (symbol, other) AS (
    SELECT symbol, symbol FROM bronze_profiles
    UNION
    SELECT symbol, there FROM reachable JOIN links ON other = here
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size
FROM reachable
GROUP BY symbol
