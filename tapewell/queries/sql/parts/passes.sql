(SELECT bool_and(passed) FROM ({{validate_$1}}) WHERE severity = 'hard')
