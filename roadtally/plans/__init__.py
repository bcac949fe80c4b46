"""Job entry points. Each takes a Spark session and an input folder, and returns a DataFrame.

The folder is an archive of readings. Except for jobs that replay an archive (``updates``,
``streams``), it can also be a warehouse root. ``study`` defines the dates and the service day.
Jobs that write tables put them under ``target``, or by default in a new folder under
``spark.checkpoint.dir``.
"""
