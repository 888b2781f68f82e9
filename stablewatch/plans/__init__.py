"""Jobs.  Each module holds DataFrame -> DataFrame transformations and, at
the bottom, job functions taking ``(spark, base)`` -- the folder holding the
landed input tables -- that read inputs, write the job's tables and return
the result as a DataFrame."""
