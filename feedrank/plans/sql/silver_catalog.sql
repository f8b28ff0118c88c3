SELECT * FROM kev_silver
