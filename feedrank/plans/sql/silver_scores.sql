SELECT * FROM epss_silver
