-- The ten highest speeds, repeats kept.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY speed DESC) AS INTEGER) AS rank, speed
  FROM passages WHERE speed IS NOT NULL
) WHERE rank <= 10
