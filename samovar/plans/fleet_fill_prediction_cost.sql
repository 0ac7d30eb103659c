SELECT o.id,
       CASE WHEN o.estimated_route_length > 0
            THEN TRY_CAST(round(CAST(o.estimated_route_length AS DECIMAL(18, 4)) * t.price, 2) AS DECIMAL(9, 2))
       END AS prediction_cost
FROM taxi_order o
LEFT JOIN taxi_tariff t ON t.id = o.tariff_id
