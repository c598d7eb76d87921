"""Jobs assembled from the operators. Each module holds one workload:

* ``order_mart``  -- staged orders and lines, the order fact table, its checks.
* ``inspections`` -- RED violations per business from an inspection export.
* ``weather``     -- landed weather responses to a history joined to cities.
* ``students``    -- a constrained student table loaded batch by batch.
* ``roster``      -- crew roster responses fanned out to greetings.
* ``calls``       -- sales-call features, models and their evaluation.

Functions named like the queries take ``(spark, tables_dir)``, read the raw
tables from that folder and return a DataFrame.
"""
