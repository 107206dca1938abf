"""Co-comment graphs and post recommendations for discussion sites, built on Spark."""
