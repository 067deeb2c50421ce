"""Statistical models for the panel data.

Observations are aggregated in Spark. Only parameter-sized results are collected to the driver.
"""
