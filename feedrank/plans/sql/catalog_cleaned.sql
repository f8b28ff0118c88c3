SELECT * FROM kev_cleaned
