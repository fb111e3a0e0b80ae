SELECT a.src AS title_a, a.dst AS title_b
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
