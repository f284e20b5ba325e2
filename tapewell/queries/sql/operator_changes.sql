WITH earlier AS (
    SELECT district_code, lease_nbr, min(operator_number) AS old_operator_number
    FROM p4_root
    WHERE oil_gas_code = 'O'
    GROUP BY ALL
),
later AS (
    SELECT district_code, lease_nbr, min(operator_number) AS new_operator_number
    FROM ({{load_p4_tape}})
    WHERE oil_gas_code = 'O'
    GROUP BY ALL
)
SELECT district_code, lease_nbr, if(old_operator_number IS NULL, 'new', 'transferred') AS change_kind,
       old_operator_number, new_operator_number
FROM later LEFT JOIN earlier USING (district_code, lease_nbr)
WHERE old_operator_number IS DISTINCT FROM new_operator_number
