-- Each marketplace's newest category snapshot.
FROM category_latest
QUALIFY rank() OVER (PARTITION BY marketplace ORDER BY end_date DESC, start_date DESC) = 1
