SELECT DISTINCT ON (lease_id) lease_id, operator_number, organization_name
FROM ({{build_lease_operators}})
ORDER BY lease_id, operator_number, organization_name NULLS LAST
