-- Distinct order-line keys whose undelimited key text is shared by another key.
WITH k AS (
  SELECT DISTINCT SalesOrderId, LineItemId, SalesOrderId || LineItemId AS hashed_text
  FROM sales_rows WHERE SalesOrderId IS NOT NULL AND LineItemId IS NOT NULL),
g AS (SELECT hashed_text, count(*) AS keys_in_group FROM k GROUP BY hashed_text HAVING count(*) > 1)
SELECT k.SalesOrderId, k.LineItemId, k.hashed_text, g.keys_in_group FROM k JOIN g USING (hashed_text)
