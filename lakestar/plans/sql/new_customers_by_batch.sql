-- Each folded customer name at the first batch that delivered it.
WITH r AS (SELECT CAST(batch_no AS INTEGER) AS batch_no, lower(rtrim(CUSTOMERNAME, ' ')) AS name_folded, CUSTOMERNAME
           FROM customer_rows WHERE CUSTOMERNAME IS NOT NULL),
f AS (SELECT name_folded, min(batch_no) AS batch_no FROM r GROUP BY 1)
SELECT f.batch_no, f.name_folded, count(*) AS rows, count(DISTINCT r.CUSTOMERNAME) AS spellings
FROM f JOIN r ON r.name_folded = f.name_folded AND r.batch_no = f.batch_no
GROUP BY 1, 2
