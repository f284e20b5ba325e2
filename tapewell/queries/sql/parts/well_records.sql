-- Every whole well record with the bore open at its position.
WITH records AS MATERIALIZED ({{parts/records wells_tape 247}})
SELECT r.*, bore.ordinal AS root_ordinal, bore.t[3:10] AS api_number
FROM records r
ASOF LEFT JOIN (FROM records WHERE seg_key = '01') bore ON r.ordinal >= bore.ordinal
