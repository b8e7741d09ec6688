"""Boosted-tree models on Spark MLlib: fitting, tuning and the three forecast jobs."""
