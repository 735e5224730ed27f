"""Starcast: a Spark warehouse that relates local business reviews to daily weather."""
