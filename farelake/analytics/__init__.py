"""Reports on demand, revenue, routes and the fleet.

An argument named ``valid_trips`` is a DataFrame of valid trips with their derived columns.
"""
