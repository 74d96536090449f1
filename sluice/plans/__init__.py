"""End-to-end jobs over the plant tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns the result DataFrame without collecting it.
"""
