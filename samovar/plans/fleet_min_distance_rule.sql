-- Orders whose estimated route is 2 km or less.
SELECT id, estimated_route_length FROM taxi_order WHERE estimated_route_length <= 2.00
