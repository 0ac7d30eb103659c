-- The venue records unchanged.
SELECT * FROM venue
