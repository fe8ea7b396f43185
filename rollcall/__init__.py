"""rollcall: PySpark jobs for a live feed of event RSVPs.

``operators`` hold DataFrame-to-DataFrame building blocks, ``functions`` the column
expressions they share, ``sources`` and ``sinks`` the table readers and keyed writers,
``streaming`` the Structured Streaming jobs, and ``plans`` the runnable jobs, each a
function of a Spark session and the folder holding the landed tables.
"""
