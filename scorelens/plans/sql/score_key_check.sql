-- Keys listed more than once in the score file, with rows and distinct versions.
WITH v AS (SELECT DISTINCT * FROM vantage_scores),
c AS (SELECT loan_identifier, count(*) AS row_count FROM vantage_scores GROUP BY 1 HAVING count(*) > 1)
SELECT c.loan_identifier, c.row_count,
       (SELECT count(*) FROM v WHERE v.loan_identifier IS NOT DISTINCT FROM c.loan_identifier) AS versions
FROM c
