-- Spellings of address.city grouped by case and accents, with each group's commonest spelling.
WITH v AS (SELECT city AS value, count(*)::BIGINT AS value_rows FROM address WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT *, translate(lower(value), 'áéíóúü', 'aeiouu') AS group_key FROM v),
g AS (SELECT group_key, sum(value_rows)::BIGINT AS group_rows,
             arg_min(value, (-value_rows, value)) AS canonical FROM k GROUP BY group_key)
SELECT k.value, k.group_key, g.canonical, k.value_rows, g.group_rows FROM k JOIN g USING (group_key)
