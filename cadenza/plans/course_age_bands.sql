-- The first "lo-hi años" band of each course name.
SELECT id AS course_id, name,
       CASE WHEN regexp_matches(name, '([0-9]+)-([0-9]+) años')
            THEN TRY_CAST(regexp_extract(name, '([0-9]+)-([0-9]+) años', 1) AS INT) END AS band_lo,
       CASE WHEN regexp_matches(name, '([0-9]+)-([0-9]+) años')
            THEN TRY_CAST(regexp_extract(name, '([0-9]+)-([0-9]+) años', 2) AS INT) END AS band_hi
FROM course
