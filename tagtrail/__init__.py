"""tagtrail: interest and event analytics on Spark.

The library turns raw bid-log lines and two dictionary text files into
per-city, per-day interest tags, matches those tags to events from stored
search replies, summarises attendance and description words, and ranks the
people who attend most often.  Every step is a function from DataFrames to a
DataFrame, planned by Catalyst; nothing is collected to the driver.
"""

__version__ = "0.1.0"
