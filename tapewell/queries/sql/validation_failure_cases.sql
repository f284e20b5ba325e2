WITH cells AS (
    {{parts/cells production_root}}
    UNION ALL {{parts/cells production_cycle}}
    UNION ALL {{parts/cells production_report}}
    UNION ALL {{parts/cells p4_root}}
    UNION ALL {{parts/cells p5_organizations}}
    UNION ALL {{parts/cells wells_root}}
    UNION ALL {{parts/cells wells_completion}}
    UNION ALL {{parts/cells wells_new_location}}
),
demands AS (
    SELECT *,
           CASE column_name
               WHEN 'district_code' THEN 2
               WHEN 'lease_nbr' THEN if(table_name = 'wells_completion', 5, 6)
               WHEN 'api_number' THEN 8
               WHEN 'p5_status' THEN 1
           END AS width,
           column_name IN ('district_code', 'lease_nbr', 'api_number', 'rpt_cycle_key_yymm', 'organization_name')
               OR (table_name, column_name) = ('p5_organizations', 'operator_number') AS must_be_filled,
           must_be_filled OR table_name IN ('production_root', 'p4_root', 'p5_organizations') OR column_name IN (
               'oil_production_bbl', 'casinghead_gas_mcf',
               'field_district', 'orig_compl_year', 'total_depth', 'oil_code'
           ) AS must_be_present
    FROM cells
),
failures(table_name, column_name, rule_name, failure_case) AS (
    SELECT table_name, column_name,
           unnest([
               if(must_be_present AND text IS NULL, 'not_null', NULL),
               if(must_be_filled AND {{parts/is_blank text}}, 'not_blank', NULL),
               if(length(text) <> width, 'length', NULL),
               if(column_name = 'oil_gas_code' AND text NOT IN ('O', 'G'), 'in_set', NULL),
               if(column_name IN ('rpt_cycle_key_yymm', 'orig_compl_year') AND text NOT SIMILAR TO '[0-9]{4}',
                  'digits', NULL),
               if(column_name = 'total_depth' AND {{parts/stripped text}} NOT SIMILAR TO '[0-9]+', 'digits', NULL)
           ]),
           coalesce(text, '<null>')
    FROM demands
    UNION ALL {{parts/repeated_keys production_root district_code,lease_nbr}}
    UNION ALL {{parts/repeated_keys production_cycle district_code,lease_nbr,rpt_cycle_key_yymm}}
    UNION ALL {{parts/repeated_keys production_report district_code,lease_nbr,rpt_cycle_key_yymm}}
    UNION ALL {{parts/repeated_keys wells_root api_number}}
)
SELECT *, count(*) AS n_rows FROM failures WHERE rule_name IS NOT NULL GROUP BY ALL
