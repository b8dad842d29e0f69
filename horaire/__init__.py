"""horaire: bus timetable analytics on Spark DataFrames.

Turns raw next-vehicle API logs into typed observations, loads GTFS feeds into
typed tables, reprojects and matches stop locations, and reports waiting-time
grids, data quality and schedule adherence.
"""
