"""Models for trip duration, tips, tariffs, demand and anomaly detection.

Each model is fitted on all trips in a few passes with bounded output size. Parameters named
``valid`` take a DataFrame of valid trips with their derived columns.
"""
