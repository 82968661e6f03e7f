-- uses: costars
SELECT src AS person_a, dst AS person_b, count(*) AS shared_titles, min(year) AS first_year, max(year) AS last_year
FROM costars WHERE src < dst
GROUP BY ALL
