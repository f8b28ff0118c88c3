SELECT * FROM epss_cleaned
