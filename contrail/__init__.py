"""Flight analytics and arrival-delay forecasting on Spark.

The package turns API pages of flight records into typed, date-partitioned
tables, answers the traffic questions a dashboard asks of them, and trains,
evaluates and applies a gradient-boosted arrival-delay model.  Every step is a
DataFrame transformation that Spark plans and distributes:

* ``functions`` - column builders (parsing dirty text, zone names, clock text,
  delay labels).
* ``operators`` - DataFrame-to-DataFrame steps (flattening, page handling,
  reports, features, sampling, encoding, the model, forecasting).
* ``sources`` - tables read from a data folder, the gold table, bronze files,
  the flight API and legacy JDBC tables.
* ``streaming`` - Structured Streaming jobs over the message topics.
* ``plans`` - ready-to-run queries and jobs that bind the operators to the
  tables of one data folder.
"""

__version__ = "0.1.0"
