-- uses: loaded_funds
WITH winners AS (
    SELECT amfi_code, scheme_name, fund_house, category, plan_type, d.value AS launch_date,
        min(change_id) OVER (PARTITION BY amfi_code) AS announced
    FROM fund_changes c LEFT JOIN parsed_dates d ON d.text = c.launch_date
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY effective_date DESC, change_id DESC) = 1
), same AS (
    SELECT * EXCLUDE (announced) FROM winners INTERSECT SELECT * EXCLUDE (fund_key) FROM loaded_funds
)
SELECT *, 'unchanged' AS outcome FROM loaded_funds ANTI JOIN winners USING (amfi_code)
UNION ALL
SELECT fund_key, w.* EXCLUDE (announced), if(amfi_code IN (SELECT amfi_code FROM same), 'unchanged', 'updated')
FROM winners w JOIN loaded_funds USING (amfi_code)
UNION ALL
SELECT (SELECT count(*) FROM loaded_funds) + row_number() OVER (ORDER BY announced), * EXCLUDE (announced), 'inserted'
FROM winners ANTI JOIN loaded_funds USING (amfi_code)
