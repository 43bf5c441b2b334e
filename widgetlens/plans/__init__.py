"""Named jobs. Each takes (spark, folder, **parameters), reads the tables under
``folder`` with their declared schemas, and returns the result DataFrame."""
