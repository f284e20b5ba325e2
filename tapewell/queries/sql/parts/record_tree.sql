-- A record has a parent if the nearest earlier record with any key above its own has the parent's key.
WITH records AS MATERIALIZED (
    SELECT *, {{parts/parent_key second_key}} AS third_key
    FROM (
        SELECT *, {{parts/parent_key parent_key}} AS second_key
        FROM (SELECT *, {{parts/parent_key seg_key}} AS parent_key FROM ({{parts/all_records}}))
    )
),
parents AS (
    SELECT child.tape, child.ordinal, max(above.ordinal) AS parent_ordinal
    FROM (SELECT *, unnest([parent_key, second_key, third_key]) AS key_above FROM records) child
    ASOF JOIN records above
        ON child.tape = above.tape AND child.key_above = above.seg_key AND child.ordinal > above.ordinal
    GROUP BY child.tape, child.ordinal, child.parent_key
    HAVING arg_max(above.seg_key, above.ordinal) = child.parent_key
)
SELECT r.*, parent_ordinal, root.ordinal AS root_ordinal, root.t AS root_text
FROM records r
ASOF LEFT JOIN (FROM records WHERE seg_key = if(tape = 'p5_tape', 'A ', '01')) root
    ON r.tape = root.tape AND r.ordinal >= root.ordinal
LEFT JOIN parents ON r.tape = parents.tape AND r.ordinal = parents.ordinal
