-- Orders with an empty predicted-cost column.
SELECT *, CAST(NULL AS DECIMAL(9,2)) AS prediction_cost FROM taxi_order
