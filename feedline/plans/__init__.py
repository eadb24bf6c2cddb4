"""Jobs, one function of (spark, folder of tables) each, and their reference SQL."""
