WITH states AS (
    SELECT amfi_code, scheme_name, fund_house, category, plan_type, NULL::DATE AS valid_from FROM fund_master
    UNION ALL
    SELECT amfi_code, scheme_name, fund_house, category, plan_type, effective_date FROM fund_changes
    QUALIFY row_number() OVER (PARTITION BY amfi_code, effective_date ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY [scheme_name, fund_house, category, plan_type] IS DISTINCT FROM
        lag([scheme_name, fund_house, category, plan_type])
        OVER (PARTITION BY amfi_code ORDER BY valid_from NULLS FIRST)
)
SELECT amfi_code, (row_number() OVER w)::INTEGER AS version_no, scheme_name, fund_house, category, plan_type,
    valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY amfi_code ORDER BY valid_from NULLS FIRST)
