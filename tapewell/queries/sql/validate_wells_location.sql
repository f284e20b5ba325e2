WITH counts AS (SELECT {{parts/identifier_rules api_number 8}}, {{parts/position_rules}} FROM wells_new_location)
{{parts/rule_report}}
