SELECT district_code, lease_nbr, district_code || '-' || lease_nbr AS lease_id,
       operator_number, organization_name, p5_status
FROM (
    SELECT district_code, lease_nbr, min(operator_number) AS operator_number
    FROM p4_root
    WHERE oil_gas_code = 'O'
    GROUP BY ALL
)
LEFT JOIN p5_organizations USING (operator_number)
