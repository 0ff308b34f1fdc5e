"""Spark-native analytics for public transport occupancy feeds.

Daily stop-level occupancy files of trains, light rail, ferries and buses are
cleaned and assembled into one nested record per trip and service day.  Views
over those trips answer which services call at a station or run on a route,
how full they get and how the load changes from stop to stop, over any number
of days and modes at once.

Layout:

* ``sources``   readers and writers: feed tables, landed text files, JSON
  documents, lookups, the slim rail export and the dataset catalogue.
* ``functions`` column expressions (occupancy floor, crowding bands, text and
  time formatting) built only from Spark's built-in functions.
* ``operators`` ``DataFrame -> DataFrame`` steps: cleaning, trip assembly,
  dimensions, per-stop series, boards, indexes and statistics.
* ``plans``     end-to-end jobs over a folder of feed tables.
* ``streaming`` incremental ingestion of newly landed feed deliveries.
"""

__version__ = "0.1.0"
