"""Models for demand forecasting, anomaly detection and station clustering.

Rows stay on the executors; only model parameters are collected to the driver.
"""
