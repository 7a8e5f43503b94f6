-- uses: parsed_dates
SELECT row_number() OVER (ORDER BY feed_pos) AS fund_key, amfi_code, scheme_name, fund_house, category, plan_type,
    d.value AS launch_date
FROM fund_master m LEFT JOIN parsed_dates d ON d.text = m.launch_date
