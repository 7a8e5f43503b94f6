WITH RECURSIVE successors AS (
    SELECT amfi_code, merged_into FROM fund_changes
    WHERE merged_into IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY effective_date DESC, change_id DESC) = 1
), codes AS (
    SELECT DISTINCT amfi_code FROM (
        SELECT amfi_code FROM fund_master UNION ALL SELECT unnest([amfi_code, merged_into]) FROM fund_changes
    )
    WHERE amfi_code IS NOT NULL
), absorbed(amfi_code, survivor_code, hops) AS (
    SELECT amfi_code, amfi_code, 0 FROM codes ANTI JOIN successors USING (amfi_code)
    UNION ALL
    SELECT s.amfi_code, survivor_code, hops + 1 FROM absorbed a JOIN successors s ON s.merged_into = a.amfi_code
)
SELECT *, hops IS NULL AS is_cyclic FROM codes LEFT JOIN absorbed USING (amfi_code)
