"""Queries over a data folder: each takes a Spark session and the folder and returns a DataFrame."""
