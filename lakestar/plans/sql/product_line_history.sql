-- Product lines each folded product code was delivered with, and over which batches.
WITH p AS (
  SELECT lower(rtrim(PRODUCTCODE, ' ')) AS code_folded, PRODUCTLINE, CAST(min(batch_no) AS INTEGER) AS first_batch,
         CAST(max(batch_no) AS INTEGER) AS last_batch, count(*) AS rows
  FROM product_rows WHERE PRODUCTCODE IS NOT NULL AND PRODUCTLINE IS NOT NULL GROUP BY 1, 2)
SELECT p.*, count(*) OVER (PARTITION BY code_folded) AS lines_for_code FROM p
